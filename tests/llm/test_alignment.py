"""Aligned tokenizers against whole texts encoded and compared offset by offset."""

import hashlib
import itertools
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nearscore.llm import alignment
from nearscore.llm.word_encoder import byte_letters
from tests.llm.data import ODD, no_docs, odd_docs, prose, tokenizer

TEXTS = [text for _, text in ODD] + [
    prose(3, 400),
    "a  b \n c\r\n d ",
    "x</s> <|endoftext|><s>",
    "an ordinary text with ▁ in it",
    "日本語 😀😀 ﬁne naïve space   x",
    "\0 nul \x1c control \x85 \t",
    "'s don't ''' 12345678 1 2",
]


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def ends(parts):
    """Where each part ends, and which it is."""
    return {end: k for k, end in enumerate(itertools.accumulate(map(len, parts)))}


def brute_force(texts):
    a, b = Tokenizer.from_str(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_proto=model())
    a.encode_special_tokens = True
    letters = byte_letters()
    made, counts = [], Counter()
    for text in texts:
        encoded = a.encode(" " + (text or ""), add_special_tokens=False)
        ids_a, ids_b = encoded.ids, b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in t) for t in encoded.tokens]
        bytes_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids_b)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            made.append(None)
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        groups, links, from_a, from_b = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, ids_a[from_a:to_a])) + "|" + ",".join(map(str, ids_b[from_b:to_b])))
            links.append((ids_a[to_a - 1], ids_b[to_b - 1]))
            from_a, from_b = to_a, to_b
        counts.update(links)
        made.append((len(ids_a), len(ids_b), groups, links))
    best = Counter()
    for (_, own_b), n in counts.items():
        best[own_b] = max(best[own_b], n)
    for one in made:
        if one is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, groups, links = one
            n_best = sum(counts[link] == best[link[1]] for link in links)
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            yield n_a, n_b, len(groups), len(links), n_best, sum(counts[link] for link in links), digest


def aligned(docs):
    return alignment.align_tokens(docs, tokenizer("byte_bpe_50k.json"), model())


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in aligned(docs).collect()}
    assert found == dict(enumerate(brute_force(TEXTS)))


def test_rare_pairs_are_joined(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 5)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in aligned(docs).collect()} == dict(enumerate(brute_force(TEXTS)))


def test_odd_tables(spark):
    rows = aligned(odd_docs(spark)).collect()
    assert len(rows) == len(ODD)
    assert [r["groups_sha256"] for r in rows if r["doc_id"] in (2, 3)] == ["", ""]
    assert len({tuple(r) for r in rows if r["doc_id"] == 8}) == 1
    assert aligned(no_docs(spark)).count() == 0
