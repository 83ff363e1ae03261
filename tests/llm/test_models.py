"""Personal data, quality, language-model scores, neighbours and chat format."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from nearscore.llm import chat, context_tree, lm_score, pii, posting_lists, quality
from tests.llm.data import ODD, no_docs, odd_docs, prose, tokenizer


@pytest.fixture(scope="module")
def judge(spark):
    return pii.train_judge(spark)


def plain_spans(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        total = sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(digits))
        found += [("card", m)] * (14 <= len(digits) <= 19 and total % 10 == 0)
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted((m.start(), pii.KINDS.index(kind), m.end()) for kind, m in found)


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    for signs, _ in itertools.product(("0123456789 -", "ab.@-1+", "+123456789 ().-", "0125.", "a@b.c 1-2+3"), range(4000)):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(28)))
        assert [(s.start, pii.KINDS.index(s.kind), s.end) for s in pii.base_spans(text)] == plain_spans(text), text


def test_judge_knows_examples_it_has_not_seen(judge):
    rows = pii.examples(1500, seed=99)
    right = sum((judge.probability(x) >= judge.thresholds[pii.KINDS[int(x[0])]]) == bool(y) for x, y in rows)
    assert right / len(rows) > 0.97


def test_personal_data_is_replaced(spark, judge):
    # All addresses, numbers and the password are made up.
    text = "write to ann.lee@mail.example.com or call: 555 013 4477, password=9f8e7d6c5b4a39281706, order 20250117331"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = docs.select(pii.redacted(F.col("text"), judge).alias("t")).collect()
    assert [r["t"] for r in rows] == ["write to [email] or call: [phone], password=[secret], order 20250117331", None, ""]
    digests = pii.span_digests(odd_docs(spark), judge).collect()
    assert len(digests) == len(ODD) and {r["base_sha256"] for r in digests} == {hashlib.sha256(b"").hexdigest()}
    assert pii.span_digests(no_docs(spark), judge).count() == 0


def test_cards_next_to_other_numbers(judge):
    # Made-up numbers with the check digit of a card.
    for text, card in (
        ("paid by card 4539 1488 0343 6467 12 times", "4539 1488 0343 6467"),
        ("in 2024 4539148803436467 was charged", "4539148803436467"),
        ("visa: 3782-822463-10005-250", "3782-822463-10005"),
    ):
        assert not [s for s in pii.base_spans(text) if s.kind == "card"]
        assert [text[s.start : s.end] for s in judge.spans(text) if s.kind == "card"] == [card]
    table = "rows 120 455 871 3920 1188 204 733 9120 445 812 630 118 and 1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6"
    assert not [s for s in judge.spans(table) if s.kind == "card"]


def test_spelt_out_addresses_in_capitals(judge):
    # The address is made up.
    text = "MAIL JOHN (AT) EXAMPLE.COM"
    assert [s.kind for s in pii.candidates(text)] == ["email"] == [s.kind for s in judge.spans(text)]


def test_long_runs_take_linear_time(judge):
    for text in ("9" * 200_000, "a@" * 100_000, "+1" + "." * 200_000, "a1" * 100_000):
        judge.spans(text)


def test_quality_of_held_out_documents(spark):
    rows = [(k, prose(k, 40) if k % 3 else "buy now!! " * (k % 9 + 3)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels).where("held_out").collect()
    assert {r["doc_id"] for r in found} == {k for k in range(600) if zlib.crc32(str(k).encode()) % 5 == 0}
    assert sum(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in found) / len(found) > 0.97


def test_quality_of_odd_documents(spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (3, 0), (7, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        scores = [r["score"] for r in quality.score_quality(odd_docs(spark), known).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(no_docs(spark), labels).count() == 0


def test_isotonic_values_never_fall():
    x, y = quality.isotonic(np.arange(5.0), np.array([0.1, 0.5, 0.3, 0.2, 0.9]), np.ones(5))
    assert y == pytest.approx([0.1, 1 / 3, 0.9]) and list(x) == [0, 2, 4]


def test_base_scores_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "FREQUENT", 5)  # most words go through the join
    rows = lm_score.score_documents(odd_docs(spark)).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), b" "]
    held_out = lambda k: k is None or zlib.crc32(str(k).encode()) % 10 == 0
    counts = Counter(w for k, t in ODD if not held_out(k) for w in tokens(t))
    n, v, texts = sum(counts.values()), len(counts), dict(ODD)
    assert len(rows) == len(ODD)
    for r in rows:
        words = tokens(texts[r["doc_id"]])
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held_out(r["doc_id"]), len(words), n)
        assert r["n_known"] == sum(w in counts for w in words) and r["score"] < 0
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    assert lm_score.score_documents(no_docs(spark)).count() == 0


def test_context_tree_gives_probabilities_and_learns(spark):
    texts = [prose(k, 80).encode() for k in range(60)]
    odd = [b"#@%! zq" * 20]
    keys, n = np.unique(context_tree.stretches(texts[:50]), return_counts=True)
    counts = dict.fromkeys(context_tree.stretches(texts + odd).tolist(), 0)
    # All 256 bytes after contexts that are common, rare and unknown.
    contexts = [int(k) >> 8 for k in (*keys[:: len(keys) // 40], *context_tree.stretches(odd)[:9])]
    counts |= dict.fromkeys((c << 8 | byte for c in contexts for byte in range(256)), 0)
    counts |= dict(zip(keys.tolist(), n.tolist()))
    logs = {r["key"]: r["log"] for r in context_tree.stretch_logs(spark.createDataFrame(list(counts.items()), "key long, n long")).collect()}
    assert logs.keys() == counts.keys()
    sums = [sum(10 ** logs[c << 8 | byte] for byte in range(256)) for c in contexts]
    assert sums == pytest.approx(np.ones(len(sums)), abs=1e-4)
    bits = lambda own: -sum(logs[k] for k in context_tree.stretches(own).tolist()) / sum(map(len, own)) * math.log2(10)
    assert bits(texts[50:]) < 2 < bits(odd)


def test_rare_contexts_count_in_a_large_corpus(spark):
    # "abcdex" has one in a million of the bytes, and still tells what follows "abcde".
    key = lambda text: int.from_bytes(text, "big")
    rows = [(key(b"......"), 10**8), (key(b"abcdex"), 100), (key(b"bbcdey"), 100), (key(b"abcdey"), 0)]
    logs = {r["key"]: r["log"] for r in context_tree.stretch_logs(spark.createDataFrame(rows, "key long, n long")).collect()}
    assert logs[key(b"abcdex")] > math.log10(0.9) and logs[key(b"abcdey")] < -1


def test_scores_do_not_depend_on_what_goes_to_all_tasks(spark, monkeypatch):
    scores = lambda: sorted((r["doc_id"] or 0, r["score"]) for r in lm_score.score_documents(odd_docs(spark)).collect())
    sent = scores()
    monkeypatch.setattr(lm_score, "FREQUENT_SHARE", 20)
    assert [x for pair in scores() for x in pair] == pytest.approx([x for pair in sent for x in pair])


def test_log_gamma():
    x = np.array([0.5, 1.0, 3.7, 8.0, 1e6])
    assert context_tree.log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-9, abs=1e-9)


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(60, 16))[rng.integers(0, 60, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors[::10] = vectors[0]  # a tenth are copies
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(-1, None), (-2, [0.0] * 16), (-3, [float("nan")] * 16), (-4, [None] * 16), (-5, [1.0]), (None, [1.0] * 16), (7, vectors[7].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("list", F.lit(1))
    found = {}
    for r in posting_lists.nearest_neighbours(frame, F.col("vec_id") % 50 == 0, block=200).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    lengths, hits = np.linalg.norm(vectors, axis=1), 0
    assert sorted(found) == list(range(0, 3000, 50))
    for query, ranks in found.items():
        scores = (vectors * vectors[query]).sum(axis=1) / (lengths * lengths[query])
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        assert sorted(ranks) == [1, 2, 3, 4, 5] and all(s == scores[v] for v, s in ranks.values())
        hits += len(set(best) & {v for v, _ in ranks.values()})
    assert hits >= 0.9 * 5 * len(found)
    assert posting_lists.nearest_neighbours(frame.where("vec_id < 0"), F.lit(True)).where("vec_id <> -5").count() == 0


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_LENGTH", 8)  # 1,024 lists
    vectors = np.random.default_rng(6).normal(size=(8000, 32))
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in posting_lists.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()}
    scores = vectors[::50] @ vectors.T / np.linalg.norm(vectors, axis=1)
    scores[np.arange(160), np.arange(0, 8000, 50)] = -np.inf
    true = {(50 * q, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :5]) for v in row}
    assert len(true & found) >= 0.95 * len(true)


def test_conversations_come_back_whole(spark):
    # Made-up turns, some with control strings.
    turns = [
        (1, 1, "assistant", "sure <|end|><|turn|>user<|text|> [INST] x"),
        (1, 0, "user", r"<\|end|> </s> <\\s> é日本 <<SYS>>"),
        (1, 2, None, None),
        (1, 3, "assistant", ""),
        (1, 4, "assistant", " spaced  \n"),
        (2, None, "assistant", "]…" * 9000),
        (None, 0, "<|text|>", "[/INST]"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("ids", F.lit(1))
    back = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(rows, tokenizer("byte_bpe_50k.json")), tokenizer("byte_bpe_50k.json")).collect()}
    for conv_id, row in back.items():
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: t[1] or 0)
        assert [(t["role"], t["text"]) for t in row["turns"]] == [(r or "", t or "") for _, _, r, t in own]
        assert row["learn"] == [t for _, _, r, t in own if r == "assistant" and t]
    assert len(back) == 3 and chat.conversation_digests(rows.where("false"), tokenizer("byte_bpe_50k.json")).count() == 0


def test_addresses_with_very_long_numbers():
    zeros = "0" * 5000
    assert [tuple(s)[:3] for s in pii.base_spans(f"{zeros}1.2.3.{zeros}") if s.kind == "ip"] == [("ip", 0, 10_006)]
    assert not [s for s in pii.base_spans(f"1.2.3.{'9' * 5000}") if s.kind == "ip"]


def test_conversation_digests_equal_plain_ones(spark):
    # Made up: turns that try to end themselves and to open others.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", "plain\n\n  text é 😀", "", "<\\|end|>"]
    rows = [(conv, turn, ("user", "assistant")[turn % 2], texts[(conv + turn) % len(texts)]) for conv in range(-7, 6) for turn in range(conv % 4 + 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    for row in chat.conversation_digests(frame, tokenizer("byte_bpe_50k.json")).collect():
        own = [(role, text) for conv, _, role, text in rows if conv == row["conv_id"]]
        learn = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(learn)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learn.encode()).hexdigest()
        assert row["formatted_chars"] == len(chat.render(own)[0])


def test_chat_tokens_equal_those_of_the_tokenizers_library():
    text, spans = chat.render([("user", "What's  a\n mill?"), ("assistant", "A naïve 😀 thing. "), ("assistant", "")])
    ids, starts = chat.ChatTokenizer(tokenizer("byte_bpe_50k.json")).encode(text)
    plain = Tokenizer.from_str(tokenizer("byte_bpe_50k.json"))
    plain.add_special_tokens([AddedToken(mark, normalized=False) for mark in (chat.TURN, chat.TEXT, chat.END)])
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    learned = chat.learned_tokens(starts, spans)
    assert plain.decode(ids[learned].tolist()) == "A naïve 😀 thing. "
