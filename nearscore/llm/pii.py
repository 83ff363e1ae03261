"""Personal data in texts: exact formats first, then candidates that boosted trees judge.

Mail addresses, IP addresses, payment cards and phone numbers in their usual formats are
always found.  Generators with high recall propose more spans, which may overlap: spelt-out
mail addresses, phone numbers without a country code, cards next to other numbers, keys and
tokens.  Gradient-boosted
trees judge each by its format and the words before it.  For every kind, a threshold
calibrated on examples the trees have not seen decides what is taken.

The trees are trained by Spark on examples rendered from templates (see ``examples``).
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, values

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
# Characters of redacted text that are kept as Python objects.
AT_ONCE = 1 << 20
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# Runs of digits are taken whole, so that a long one is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text; ``base``: found by its exact format."""

    kind: str
    start: int
    end: int
    base: bool = False


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        # What lies before this sign cannot belong to a later address.
        free = domain.end() if domain else at + 1
        if domain:
            found.append(Span("email", start, free))
        at = text.find("@", free)
    return found


def _at_most_255(number: str) -> bool:
    """Python reads no numbers of thousands of digits, so leading zeros go first."""
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def base_spans(text: str) -> list[Span]:
    """Mail addresses, IP addresses, cards and phone numbers in their usual formats.

    Per kind, the leftmost matches that do not overlap; of these, IP addresses have parts up
    to 255, cards 14 to 19 digits that pass the Luhn test, phone numbers 10 to 15 digits.
    """
    found = _emails(text) if "@" in text else []
    if _DIGIT.search(text):
        found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if len(m[0]) >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append(Span("card", *m.span()))
        if "+" in text:
            found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted((s._replace(base=True) for s in found), key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


# Shorter runs of letters and digits are no keys or tokens.
MIN_SECRET = 12
_SPELT_AT = re.compile(r"[\w.+-]{1,64} ?[(\[{]at[)\]}] ?[\w-]{1,63}(?: ?(?:\.|[(\[{]dot[)\]}]) ?[\w-]{1,63}){1,8}", re.IGNORECASE)
_NUMBER = re.compile(r"(?<!\w)\(?[0-9]++(?:[ ().\/-]{1,2}[0-9]++)*+(?!\w)")
_TOKEN = re.compile(r"[A-Za-z0-9_+/-]++={0,2}")
# Cards are printed in groups of at least so many digits.
MIN_CARD_GROUP = 3
_CUES = {
    "phone": ("phone", "tel", "call", "mobile", "fax", "whatsapp", "contact", "cell"),
    "secret": ("token", "key", "secret", "password", "passwd", "bearer", "credential", "auth"),
    "card": ("card", "visa", "mastercard", "amex", "debit", "pay"),
    "other": ("order", "invoice", "version", "commit", "sha", "isbn", "price", "total", "page", "year", "ref", "item", "hash", "checksum"),
}


def _cards_between_numbers(text: str) -> list[Span]:
    """Groups of digits that may be a card, in runs of groups that are none as a whole."""
    found = []
    for run in _CARD.finditer(text):
        if len(run[0]) <= 14 or (len(_digits(run[0])) <= 19 and luhn(_digits(run[0]))):
            continue
        groups = [m.span() for m in re.finditer("[0-9]++", run[0])]
        for k, (start, _) in enumerate(groups):
            n = 0
            for first, end in groups[k:]:
                n += end - first
                if n > 19 or end - first < MIN_CARD_GROUP:
                    break
                if n >= 14 and luhn(_digits(run[0][start:end])):
                    found.append(Span("card", run.start() + start, run.start() + end))
    return found


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data or credentials: many more than are."""
    found = []
    if any(sign in text for sign in "([{") and "at" in text.lower():
        found += [Span("email", *m.span()) for m in _SPELT_AT.finditer(text)]
    if _DIGIT.search(text):
        found += [Span("phone", *m.span()) for m in _NUMBER.finditer(text) if 7 <= len(m[0]) <= 24 and 7 <= len(_digits(m[0])) <= 15]
        found += _cards_between_numbers(text)
        free, digit = 0, _DIGIT.search(text)
        while digit:
            start = digit.start()
            while start > free and (text[start - 1].isalnum() or text[start - 1] in "_+/-"):
                start -= 1
            end = _TOKEN.match(text, digit.start()).end()
            if end - start >= MIN_SECRET:
                found.append(Span("secret", start, end))
            free = end
            digit = _DIGIT.search(text, end)
    return found


def features(text: str, span: Span) -> list[float]:
    """The format of a candidate and what stands around it."""
    own, before = text[span.start : span.end], text[max(0, span.start - 32) : span.start].lower()
    digits, n = _digits(own), len(own)
    groups = re.findall("[0-9]+", own)
    counts = [own.count(c) / n for c in set(own)]
    return [
        KINDS.index(span.kind),
        n,
        len(digits),
        len(digits) / n,
        sum(map(str.isupper, own)) / n,
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        -sum(c * math.log2(c) for c in counts),
        float(own[0] in "(+0"),
        float(own[0] in "3456"),
        float(bool(groups) and len(groups[0]) == 4 and groups[0][:2] in ("19", "20")),
        *(float(any(cue in before for cue in cues)) for cues in _CUES.values()),
        float(before.rstrip()[-1:] in ("=", ":", '"', "'")),
        float(text[span.end : span.end + 1] in ('"', "'")),
    ]


def examples(count: int, seed: int = 11) -> list[tuple[list[float], int]]:
    """Features and labels of made-up spans: what the trees learn from."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    pick = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    word = lambda: pick(letters, rng.randint(2, 9))
    number = lambda n: pick("0123456789", n)
    code = lambda: pick(rng.choice(["0123456789abcdef", letters + letters.upper() + "0123456789"]), rng.randint(MIN_SECRET, 64)) + number(1)
    cue = lambda kind: rng.choice(_CUES[kind])
    local = lambda: rng.choice(["({}) {}-{}", "{} {} {}", "{}-{}-{}", "{}.{}.{}"]).format(number(3), number(3), number(4))
    def card() -> str:
        """A number with the first digit, the groups and the check digit of a card."""
        sizes, sign = rng.choice([(4, 4, 4, 4), (4, 6, 5), (16,), (4, 4, 4, 4, 3)]), rng.choice([" ", "-"])
        digits = rng.choice("3456") + number(sum(sizes) - 2)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        ends = [sum(sizes[: k + 1]) for k in range(len(sizes))]
        return sign.join(digits[end - n : end] for n, end in zip(sizes, ends))

    def figures() -> str:
        """A row of a table.  One in ten stretches of it has the check digit of a card by chance."""
        longest = rng.randint(MIN_CARD_GROUP, 8)
        return " ".join(number(rng.randint(MIN_CARD_GROUP, longest)) for _ in range(rng.randint(6, 30)))

    made = [
        ("email", 1, lambda: f"{word()} {word()}{rng.choice(['(at)', ' [at] ', ' (at) '])}{word()}{rng.choice(['.', ' [dot] ', '(dot)'])}{rng.choice(['com', 'org', 'net'])}"),
        ("phone", 1, lambda: f"{cue('phone')}{rng.choice([': ', ' ', ' me at '])}{local()}"),
        ("phone", 1, lambda: f"{cue('phone')}: 0{number(rng.randint(8, 10))}"),
        ("secret", 1, lambda: f"{rng.choice(['', 'api_', 'my '])}{cue('secret')}{rng.choice([' = ', ': ', '='])}{rng.choice(['', chr(34)])}{code()}{rng.choice([chr(34), ''])}"),
        ("card", 1, lambda: f"{rng.choice([cue('card'), word()])}{rng.choice([' ', ': '])}{card()} {number(rng.randint(1, 6))}"),
        ("card", 1, lambda: f"{rng.choice([cue('card'), word()])} {number(rng.randint(1, 6))} {card()}"),
        ("card", 0, lambda: f"{rng.choice([cue('other'), word()])} {figures()}"),
        ("phone", 0, lambda: f"{cue('other')} {number(rng.randint(7, 15))}"),
        ("phone", 0, lambda: f"{word()} {number(rng.randint(7, 15))}"),
        ("phone", 0, lambda: f"{word()} {rng.choice(['19', '20'])}{number(2)}-{number(2)}-{number(2)}"),
        ("phone", 0, lambda: f"{word()} {local()}"),
        ("phone", 0, lambda: f"{word()} {number(2)}.{number(3)}.{number(2)}.{number(3)}"),
        ("secret", 0, lambda: f"{cue('other')} {code()}"),
        ("secret", 0, lambda: f"{word()} {code()}"),
        ("secret", 0, lambda: f"{word()} {word()}-{word()}-{word()}-{word()}-{word()}{number(2)}"),
        ("secret", 0, lambda: f"{word()} {number(rng.randint(20, 40))}"),
    ]
    rows = []
    while len(rows) < count:
        kind, label, render = rng.choice(made)
        text = f"{word()} {word()} {render()} {word()}"
        rows += [(features(text, s), label) for s in candidates(text) if s.kind == kind]
    return rows[:count]


class Judge:
    """The trained trees as plain data, with a threshold for each kind."""

    def __init__(self, trees: list[tuple], weights: list[float]):
        self.trees, self.weights = trees, weights
        self.thresholds = dict.fromkeys(KINDS, 1.0)

    def probability(self, row: list[float]) -> float:
        margin = 0.0
        for tree, weight in zip(self.trees, self.weights):
            while len(tree) == 4:
                feature, threshold, left, right = tree
                tree = left if row[feature] <= threshold else right
            margin += weight * tree[0]
        return 1 / (1 + math.exp(-2 * margin))

    def spans(self, text: str) -> list[Span]:
        """The base spans, and the accepted candidates that touch neither them nor a likelier one."""
        found = base_spans(text)
        judged = [(self.probability(features(text, s)), s) for s in candidates(text)]
        taken = sorted((s.start, s.end) for s in _merged(found))
        for p, span in sorted(judged, key=lambda x: (-x[0], x[1])):
            if p >= self.thresholds[span.kind]:
                at = bisect_left(taken, (span.end,))
                if not at or taken[at - 1][1] <= span.start:
                    taken.insert(at, (span.start, span.end))
                    found.append(span)
        return sorted(found, key=_order)


def _merged(spans: list[Span]) -> list[Span]:
    """Overlapping spans as one, of the kind that starts first."""
    out: list[Span] = []
    for span in sorted(spans, key=_order):
        if out and span.start < out[-1].end:
            out[-1] = out[-1]._replace(end=max(out[-1].end, span.end))
        else:
            out.append(span)
    return out


def _plain(node) -> tuple:
    """A node of a Spark tree with those below it: (value,) or (feature, threshold, left, right)."""
    if not node.subtreeDepth():
        return (node.prediction(),)
    return node.split().featureIndex(), node.split().threshold(), _plain(node.leftChild()), _plain(node.rightChild())


def train_judge(spark: SparkSession, count: int = 4000, precision: float = 0.98) -> Judge:
    """Boosted trees trained on three quarters of ``count`` examples.

    On the rest, each kind's threshold is the lowest from one half on above which at least
    ``precision`` of the examples are personal data.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.linalg import Vectors

    rows = examples(count)
    fitted, rest = rows[: 3 * count // 4], rows[3 * count // 4 :]
    frame = spark.createDataFrame([(Vectors.dense(x), float(y)) for x, y in fitted], ["features", "label"])
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(frame.coalesce(1))
    judge = Judge([_plain(t._java_obj.rootNode()) for t in model.trees], list(model.treeWeights))
    for kind in KINDS:
        judged = sorted(((judge.probability(x), y) for x, y in rest if KINDS[int(x[0])] == kind), reverse=True)
        right = 0
        for seen, (p, y) in enumerate(judged, 1):
            right += y
            if right >= precision * seen and (seen == len(judged) or judged[seen][0] < p):
                judge.thresholds[kind] = max(p, 0.5)
    return judge


def personal_data(text: Column, judge: Judge) -> Column:
    """All spans of a text, by start: an array of (kind, start, end, base).  A null text has none."""

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in judge.spans(t or "")] for t in texts], dtype=object)

    return F.pandas_udf(find, "array<struct<kind: string, start: int, end: int, base: boolean>>")(text)


def redacted(text: Column, judge: Judge) -> Column:
    """The text with every span replaced by its kind in brackets; null stays null."""

    def redact(texts: pa.Array) -> pa.Array:
        done, out, size = [], [], 0
        for t in values(texts):
            parts, at = [], 0
            for span in _merged(judge.spans(t)) if t else []:
                parts += [t[at : span.start], f"[{span.kind}]"]
                at = span.end
            out.append("".join(parts) + t[at:] if parts else t)
            size += len(t or "")
            if size > AT_ONCE:
                done.append(pa.array(out, pa.string()))
                out, size = [], 0
        return pa.concat_arrays([*done, pa.array(out, pa.string())])

    return F.arrow_udf(redact, "string")(text)


def span_digests(docs: DataFrame, judge: Judge) -> DataFrame:
    """Counts and positions of the personal data in every row of ``doc_id, text``.

    Repeated rows and rows with a null id are kept; extra columns are ignored.
    """
    found = docs.select("doc_id", personal_data(F.col("text"), judge).alias("found"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["base"])
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    return span_digests(read_table(spark, data_dir, "documents"), train_judge(spark))
