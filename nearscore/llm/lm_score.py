"""Language-model scores of documents: word frequencies as a base, context-tree weighting on top.

One pass over the texts counts words and stretches of bytes.  A second pass scores every text.
The most frequent words and stretches go to all tasks; all others meet their counts or
probabilities in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.llm.common import fold, read_table, stored, text_slices
from nearscore.llm.context_tree import Lookup, stretch_logs, stretches

FOLDS = 10
HELD_OUT = 0
SMOOTHING = 0.1
# Words whose counts go to all tasks.
FREQUENT = 1 << 17
# Stretches that make up at least one in so many of the training text have their probabilities sent to
# all tasks.  There can be no more of them than this number, and others are as common in any amount of text.
FREQUENT_SHARE = 1 << 22
# Distinct words or stretches that a task holds before it hands its counts on.
HELD = 1 << 20
# Bytes of text that a task works on together; its arrays take some fifty times as much.
AT_ONCE = 1 << 20
END = b" "
WORD, STRETCH = 0, 1


def word_key(word: bytes) -> int:
    """A word as a 64-bit number; a corpus of ten million words has a collision in one of 300,000 cases."""
    import xxhash

    return int.from_bytes(xxhash.xxh64_digest(word), "little", signed=True)


def count_texts(docs: DataFrame) -> DataFrame:
    """``kind, key, n``: how often each word, end and stretch of bytes occurs in the texts that are not ``held_out``.

    Stretches that only held-out texts have are listed with an ``n`` of 0.
    """

    def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n)], ["kind", "key", "n"])

    def words_of(words: Counter) -> pa.RecordBatch:
        n = np.fromiter(words.values(), np.int64, len(words))
        return rows(WORD, np.fromiter(map(word_key, words), np.int64, len(words)), n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, keys, n = Counter(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch, held_out in ((b.filter(pc.equal(b["held_out"], held_out)), held_out) for b in batches for held_out in (False, True)):
            for texts in text_slices(batch["text"], AT_ONCE):
                texts = [t.lower() for t in texts]
                new, more = np.unique(stretches(texts), return_counts=True)
                if held_out:
                    more[:] = 0
                else:
                    for text in texts:
                        words.update(text.split())
                    words[END] += len(texts)
                keys, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n, more])).astype(np.int64)
                if len(words) > HELD:
                    yield words_of(words)
                    words.clear()
                if len(keys) > HELD:
                    yield rows(STRETCH, keys, n)
                    keys, n = keys[:0], n[:0]
        yield words_of(words)
        yield rows(STRETCH, keys, n)

    return docs.select("text", "held_out").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def frequent_logs(counted: DataFrame, logs: DataFrame) -> Lookup:
    """The probabilities of the frequent stretches."""
    total = counted.agg(F.sum("n")).first()[0] or 0
    found = logs.join(counted.where(F.col("n") >= max(1, total / FREQUENT_SHARE)).select("key"), "key").toArrow()
    return Lookup(found["key"].to_numpy(), found["log"].to_numpy())


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``doc_id, text`` by a model of the rows outside the held-out fold.

    Texts are taken with A-Z in lower case; words are separated by ASCII white space, and
    one end follows them.  ``base_score`` sums the log10 frequencies of words and end, a tenth
    added to each count; ``score`` is the context tree's log10 probability of the text's
    bytes and its end.  Null texts are empty.  Repeated rows are learned from and scored each.
    Rows with a null id are held out.  Extra columns are ignored; an empty table gives none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"))
    counts = stored(count_texts(docs))
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {r["key"]: r["n"] for r in words.orderBy(F.desc("n"), "key").limit(FREQUENT).toLocalIterator()}
    counted = counts.where(F.col("kind") == STRETCH).select("key", "n")
    stretch_table = stored(stretch_logs(counted))
    likely = frequent_logs(counted, stretch_table)
    all_log = math.log10(tokens + SMOOTHING * (distinct + 1))
    known = {key: math.log10(n + SMOOTHING) for key, n in frequent.items()}

    class Logs(dict):
        """The log count of a frequent word; not a number for others."""

        def __missing__(self, word: bytes) -> float:
            if len(self) > FREQUENT:
                self.clear()
            self[word] = found = known.get(word_key(word), math.nan)
            return found

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, row = Logs(), TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"], AT_ONCE):
                texts = [t.lower() for t in texts]
                keys = stretches(texts)
                own_logs, ends = likely.of(keys), np.cumsum([len(t) + 1 for t in texts])
                unknown = np.isnan(own_logs)
                scores = np.add.reduceat(np.where(unknown, 0, own_logs), np.r_[0, ends[:-1]])
                places = np.r_[0, np.cumsum(unknown)[ends - 1]].astype(np.int32)
                rare_stretches = pa.ListArray.from_arrays(pa.array(places), pa.array(keys[unknown]))
                sums, sizes, found, rare = [], [], [], []
                for text in texts:
                    words = [*text.split(), END]
                    own = np.fromiter(map(logs.__getitem__, words), np.float64, len(words))
                    missing = np.flatnonzero(np.isnan(own))
                    sums.append(float(np.nansum(own)))
                    sizes.append(len(words))
                    found.append(len(words) - len(missing))
                    rare.append([word_key(words[k]) for k in missing])
                part = batch.slice(at, len(texts))
                at += len(texts)
                rows = pa.array(range(row, row := row + len(texts)), pa.int64())
                columns = [rows, part["doc_id"], part["held_out"], *map(pa.array, (sizes, found, sums, scores)), pa.array(rare, pa.list_(pa.int64())), rare_stretches]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "frequent_sum", "score", "rare", "rare_stretches"])

    scored = stored(
        docs.mapInArrow(
            score,
            "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent_sum double, score double, rare array<long>, rare_stretches array<long>",
        )
    )
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum"))
    stretch_sums = scored.select("row", F.explode("rare_stretches").alias("key")).join(stretch_table, "key")
    stretch_sums = stretch_sums.groupBy("row").agg(F.sum("log").alias("stretch_sum"))
    return scored.drop("rare", "rare_stretches").join(rare, "row", "left").join(stretch_sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * all_log).alias("base_score"),
        (F.col("score") + F.coalesce("stretch_sum", F.lit(0.0))).alias("score"),
    )


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return score_documents(read_table(spark, data_dir, "documents"))
