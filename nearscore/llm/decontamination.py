"""Benchmark decontamination by spaced seeds.

A passage is known by windows of words.  A seed is a mask that looks at some positions of a
stretch and ignores the others, so a replaced word under an ignored position does not hide a
copy.  The masks together find every window of 13 words with up to two replaced ones.
Passages of fewer words are known by runs of words, so short that any copy keeps one whole.

The benchmark's seed hashes fill a bit table of fixed size, which goes to all tasks; of the
documents' seeds only those that the table lets through are joined with the benchmark's.
Each hit carries the words around it; every window that holds the seed is then compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, stored, values

# 1: the word counts, 0: it is ignored.
MASKS = ("11101011", "110100111")
# For passages shorter than a window.
RUNS = ("1", "11", "111", "1111")
WINDOW_WORDS = 13
# Passages of fewer words, such as "Yes" or "see below", say nothing about where a text comes from.
LEAST_WORDS = 3
SIMILARITY = 0.8
TABLE_BITS = 24
# Words before and after the start of a seed: all that windows with the seed can hold.
REACH = WINDOW_WORDS - 1
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’„¿¡…–—"


class Words(dict):
    """Word hashes, computed once per word; white space, case and outer marks do not count."""

    def __missing__(self, word: str) -> bytes:
        import xxhash

        if len(self) > 500_000:
            self.clear()
        core = word.lower().strip(_MARKS)
        self[word] = found = xxhash.xxh64_digest(core) if core else b""
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The hashes of a text's words in order, without words that are only marks."""
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").split())), np.uint64)


def run_of(n: int) -> str:
    """The longest run of words that every copy of a passage of ``n`` words, fewer than a window's, keeps."""
    replaced = n - math.ceil(SIMILARITY * n)
    return RUNS[math.ceil((n - replaced) / (replaced + 1)) - 1]


def seeds(words: np.ndarray, masks: Iterable[str]) -> Iterator[np.ndarray]:
    """For each mask, the hash of the seed at every position where the mask fits."""
    for mask in masks:
        number = (*MASKS, *RUNS).index(mask) + 1
        n = len(words) - len(mask) + 1
        if n > 0:
            found = np.full(n, number, np.uint64)
            for at, counts in enumerate(mask):
                if counts == "1":
                    found = (found ^ words[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
                    found ^= found >> np.uint64(29)
            yield found


def surroundings(words: np.ndarray, at: np.ndarray, outside: int) -> pa.Array:
    """The words around the positions ``at``, ``outside`` standing for what lies beyond the text."""
    edge = np.full(REACH, outside, np.uint64)
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, words, edge]), 2 * REACH + 1)[at]
    return pa.array(list(map(bytes, np.ascontiguousarray(around))), pa.binary())


def similar_windows(docs: list[bytes], items: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of surroundings: whether a window is alike, and where the first starts and the last ends.

    A window is alike when at least four fifths of its words, or of a shorter passage's, are equal.
    """
    shape = (-1, 2 * REACH + 1)
    same = np.frombuffer(b"".join(docs), np.uint64).reshape(shape) == np.frombuffer(b"".join(items), np.uint64).reshape(shape)
    total = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1)
    alike = total[:, WINDOW_WORDS:] - total[:, :-WINDOW_WORDS] >= SIMILARITY * np.minimum(lengths, WINDOW_WORDS)[:, None]
    last = alike.shape[1] - 1 - np.argmax(alike[:, ::-1], axis=1)
    return alike.any(axis=1), np.argmax(alike, axis=1) - REACH, last - REACH + WINDOW_WORDS


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end``: passages of ``benchmark`` found in ``docs``.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.  ``start`` and
    ``end`` count words of the document that are more than marks.  A passage that a document
    holds several times has a row for each place; repeated rows on either side count once.
    Null and empty texts match nothing, and neither do passages of fewer than ``LEAST_WORDS`` words.  Rows with a null id are found like others.
    """
    schema = pa.schema([("seed", pa.int64()), ("id", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("around", pa.binary())])
    columns = "seed long, id long, at int, n int, around binary"

    def seeded(outside: int, table: np.ndarray | None, masks: Iterable[str] = MASKS):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = Words()
            for batch in batches:
                for key, text in zip(values(batch["id"]), values(batch["text"])):
                    words = hashes.of(text)
                    if table is None and len(words) < LEAST_WORDS:
                        continue
                    short = table is None and len(words) < WINDOW_WORDS
                    for found in seeds(words, [run_of(len(words))] if short else masks):
                        at = np.arange(len(found))
                        if table is not None:
                            slot = found >> np.uint64(64 - TABLE_BITS)
                            at = np.flatnonzero(table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                        if len(at):
                            keys, n = pa.array([key] * len(at), pa.int64()), pa.array([len(words)] * len(at), pa.int32())
                            rows = [pa.array(found[at].view(np.int64)), keys, pa.array(at.astype(np.int32)), n]
                            yield pa.RecordBatch.from_arrays([*rows, surroundings(words, at, outside)], schema=schema)

        return find

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n = np.asarray(batch["item_words"])
                alike, start, end = similar_windows(batch["around"].to_pylist(), batch["item_around"].to_pylist(), n)
                at = np.asarray(batch["at"])
                shift = pa.array(at - np.asarray(batch["item_at"]))
                start, end = np.maximum(at + start, 0), np.minimum(at + end, np.asarray(batch["n"]))
                rows = [batch["doc_id"], batch["item_id"], shift, *(pa.array(x.astype(np.int32)) for x in (start, end))]
                found = pa.RecordBatch.from_arrays(rows, ["doc_id", "item_id", "shift", "start", "end"])
                yield found.filter(pa.array(alike))

    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").distinct()
    items = items.mapInArrow(seeded(1, None), columns)
    # One bit per slot, gathered by Spark: at most 2^TABLE_BITS / 8 bytes however large the benchmark is.
    slot = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    bits = items.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for row in bits.toLocalIterator():
        table[row["word"]] = row["bits"]

    # Documents are searched for runs only if short passages have them.
    runs = {run_of(r["n"]) for r in items.where(F.col("n") < WINDOW_WORDS).select("n").distinct().collect()}
    found = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    # Stored, so that no task needs a second Python worker for the comparison below.
    found = stored(found.mapInArrow(seeded(0, table.view(np.uint64), (*MASKS, *sorted(runs))), columns))
    found = found.select("seed", F.col("id").alias("doc_id"), "at", "n", "around")
    items = items.select(
        "seed", F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("n").alias("item_words"), F.col("around").alias("item_around")
    )
    return (
        found.join(items, "seed")
        .mapInArrow(compare, "doc_id long, item_id long, shift int, start int, end int")
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("shift")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of ``benchmark`` that a document holds."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
