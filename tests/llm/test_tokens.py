"""Token ids, token files, packing and edited counts against the plain tokenizer."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearscore.llm import packing, token_counts, token_files
from nearscore.llm.common import shared_folder
from nearscore.llm.word_encoder import WordEncoder
from tests.llm.data import ODD, no_docs, odd_docs, tokenizer


def plain(name):
    made = Tokenizer.from_str(tokenizer(name))
    made.encode_special_tokens = True
    return lambda text: made.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    rng, encoder, expected = random.Random(3), WordEncoder(tokenizer(name), known=500), plain(name)
    signs = " \n\t.,'sLlaéÉñ1-́_\0ǅΣ<|endoftext|>\x1c"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)] + [t or "" for _, t in ODD[:5]]
    for text in texts + ["a <|endoftext|> b"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(text), text


def test_token_files_hold_all_ids_in_document_order(spark):
    path, expected = shared_folder(spark), plain("byte_bpe_50k.json")
    token_files.write_token_files(odd_docs(spark), path, tokenizer("byte_bpe_50k.json"))
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 8]
    start = 0
    for row, (_, text) in zip(rows, sorted(ODD, key=lambda x: x[0] or 0)):
        assert (row["start"], row["ids"]) == (start, expected(text) + [0])
        start += row["n_tokens"]
    assert [r["doc_id"] for r in token_files.read_token_files(spark, path, [5]).collect()] == [5]


def test_token_files_of_an_empty_table(spark):
    path = shared_folder(spark)
    token_files.write_token_files(no_docs(spark), path, tokenizer("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("shares", [None, {"a": 3.0, "b": 1.0}])
def test_packing_places_every_id_once(spark, shares):
    docs = odd_docs(spark).withColumn("source", F.when(F.length("text") > 100, "a").when(F.col("doc_id") > 2, "b"))
    pieces = packing.pack(docs, tokenizer("word_bpe_49k.json"), length=64, window=256, shares=shares).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["doc_id"]].append((p["start"], p["length"], p["ids_crc32"], p["doc_tokens"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at & (at - 1) == 0 and at <= 64  # full, or a power of two
    expected = plain("word_bpe_49k.json")
    for doc_id, text in ODD:
        ids = expected(text) + [1]
        for start, length, crc, tokens in documents[doc_id]:
            assert tokens == len(ids) and crc == zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())
        assert sum(p[1] for p in documents[doc_id]) == len(ids) * (2 if doc_id == 8 else 1)


def sent_by_window(spark, totals, length, window, shares=None):
    totals = spark.createDataFrame(list(totals.items()), "source string, n long")
    sent = defaultdict(lambda: defaultdict(int))
    for r in packing.stretch_windows(totals, length, window, shares).collect():
        sent[r["window"]][r["source"]] += r["n"]
    return sent


def test_every_window_has_the_sources_in_proportion(spark):
    sent = sent_by_window(spark, {"a": 3000, "b": 1000, "c": 7}, 100, 400)
    for w in range(9):
        assert [sent[w]["a"], sent[w]["b"]] == pytest.approx([299.5, 99.8], abs=1)


def test_given_shares_hold_for_every_one_of_many_sources(spark):
    totals = {f"s{k:03}": 10_000 for k in range(300)}
    sent = sent_by_window(spark, totals, 100, 4000, shares={"s299": 0.5})
    own = 4000 * 0.5 / (0.5 + 299 / 300)
    for w in range(7):
        assert sent[w]["s299"] == pytest.approx(own, abs=100)
    others = sum(n for w in range(7) for source, n in sent[w].items() if source != "s299")
    assert others / 7 == pytest.approx(4000 - own, rel=0.25)


def test_documents_of_a_small_source_stay_together(spark):
    rows = [(k, "large", "one two three four " * 50) for k in range(200)] + [(1000 + k, "small", "one two three four " * 5) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    pieces = packing.pack(docs, tokenizer("word_bpe_49k.json"), length=64, window=256).where("source = 'small'").collect()
    # A document of less than a sequence is cut at most where a stretch and where a sequence end.
    assert max(sum(p["doc_id"] == k for p in pieces) for k in (1000, 1001, 1002)) <= 4


def test_stretches_follow_each_other_across_ranges_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_WINDOWS", 2)
    monkeypatch.setattr(packing, "RANGE_BLOCKS", 3)
    rows = [(source, k, 1 + (7 * k) % 5, k // 2 + shift) for source, shift in (("a", 0), ("b", 9)) for k in range(40)]
    found = packing.stretch_places(spark.createDataFrame(rows, "source string, stretch long, n long, window long")).collect()
    at, expected = 0, {}
    for source, k, n, _ in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        expected[source, k] = at
        at += n
    assert {(r["source"], r["stretch"]): r["place"] for r in found} == expected


def test_packing_an_empty_table(spark):
    assert packing.pack(no_docs(spark), tokenizer("word_bpe_49k.json")).count() == 0


def test_edits_keep_counts_exact():
    rng, encoder, expected = random.Random(5), WordEncoder(tokenizer("byte_bpe_50k.json")), plain("byte_bpe_50k.json")
    count = lambda text: len(encoder.encode(text)) // 4
    for _ in range(300):
        text = "".join(rng.choice("ab .,\n1") for _ in range(rng.randrange(400)))
        chars, tokens = token_counts.build(text, count)
        for _ in range(3):  # edits upon edits
            places = sorted(rng.sample(range(len(text) + 1), min(4, len(text) + 1)))
            edits = [(a, b, rng.choice(["", " ", "x y", "\n"])) for a, b in zip(places[::2], places[1::2])]
            new = text
            for a, b, replacement in reversed(edits):
                new = new[:a] + replacement + new[b:]
            text, _ = token_counts.apply_edits(text, chars, tokens, edits, count)
            assert text == new and tokens[1] == len(expected(text)) and chars[1] == len(text)


def test_counts_of_odd_texts(spark):
    """Trees that are kept and trees of one pass count the edited text alike."""
    file, expected = tokenizer("byte_bpe_50k.json"), plain("byte_bpe_50k.json")
    edits = F.expr("array(struct(0 as start, 0 as end, 'see ' as replacement))")
    kept = token_counts.edited(F.col("text"), F.col("trees"), edits, file)
    once = token_counts.counts_with_edits(F.col("text"), lambda text: [(0, 0, "see ")], file)
    state = token_counts.with_trees(odd_docs(spark), file)
    rows = state.select("doc_id", kept.alias("kept"), once.alias("once")).where("doc_id < 7").orderBy("doc_id").collect()
    after = [len(expected("see " + (t or ""))) for _, t in ODD[:6]]
    assert [r["kept"]["n_tokens"] for r in rows] == [r["once"]["n_tokens"] for r in rows] == after
    assert [r["once"]["tokens_before"] for r in rows] == [len(expected(t)) for _, t in ODD[:6]]
    assert token_counts.with_trees(no_docs(spark), tokenizer("byte_bpe_50k.json")).count() == 0
