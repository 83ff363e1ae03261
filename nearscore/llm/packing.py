"""Packing: cut and join documents into training sequences of one length, sources mixed evenly.

Every source is a queue of tokens.  The corpus is laid out in windows; in each window a
queue may send its quantum, a share of the window's tokens.  It saves what it may send until
that covers a stretch of a whole sequence's length, so that documents of small sources stay
together.  The window of a stretch follows from its place in its queue alone: a table of all
stretches gives their order, whatever the number of sources, and documents are joined to it.

Sequences are cut from this stream every ``length`` tokens.  The last, shorter stretch is
cut at powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, stored, tokenizer_text, values
from nearscore.llm.word_encoder import worker_encoder

PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
)


# Windows whose stretches are put in order together.
BLOCK_WINDOWS = 16
# Blocks whose tokens are summed up together.
RANGE_BLOCKS = 4096


class Sequences:
    """Where sequences of ``length`` tokens begin and end in a stream of ``total`` tokens."""

    def __init__(self, total: int, length: int):
        self.length, self.full = length, total // length
        rest = total - self.full * length
        # The last stretch in powers of two, largest first.
        self.tail = [self.full * length]
        for bit in reversed(range(rest.bit_length())):
            if rest >> bit & 1:
                self.tail.append(self.tail[-1] + (1 << bit))

    def pieces(self, place: int, n: int) -> Iterator[tuple[int, int, int]]:
        """The ``n`` tokens from ``place`` on as (length, sequence, offset)."""
        while n:
            sequence = place // self.length
            first, last = sequence * self.length, (sequence + 1) * self.length
            if sequence >= self.full:
                k = next(k for k, x in enumerate(self.tail) if x > place) - 1
                sequence, first, last = self.full + k, self.tail[k], self.tail[k + 1]
            size = min(n, last - place)
            yield size, sequence, place - first
            place, n = place + size, n - size


def stretch_windows(totals: DataFrame, length: int, window: int, shares: Mapping[str, float] | None = None) -> DataFrame:
    """``source, stretch, n, window``: the window in which each stretch of a queue is sent.

    ``totals`` are the tokens ``n`` of each ``source``.
    """
    share: Column = F.col("n") / F.lit(max(totals.agg(F.sum("n")).first()[0] or 0, 1))
    if shares:
        given = totals.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items()], "source string, given double")
        totals = totals.join(F.broadcast(given), "source", "left")
        share = F.coalesce("given", share)
    totals = totals.withColumn("share", share)
    every = max(totals.agg(F.sum("share")).first()[0] or 0, 1e-9)
    quantum = F.greatest(F.col("share") * window / every, F.lit(1e-3))
    # A stretch is sent when this part of it is saved.  Queues that do not send in every window differ in it, or
    # those of one size would all send in the same windows.
    part = F.when(F.col("quantum") >= length, 0.5).otherwise((F.pmod(F.xxhash64("source"), F.lit(1 << 20)) + 0.5) / (1 << 20))
    stretches = totals.withColumn("quantum", quantum).withColumn("part", part)
    stretches = stretches.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / length))).alias("stretch"))
    first = F.col("stretch") * length
    size = F.least(F.lit(length), F.col("n") - first).cast("long")
    return stretches.select("source", "stretch", size.alias("n"), (F.ceil((first + F.col("part") * size) / F.col("quantum")) - 1).alias("window"))


def stretch_places(stretches: DataFrame) -> DataFrame:
    """``source, stretch, place``: where each stretch begins when windows follow each other."""
    stretches = stored(stretches.withColumn("block", F.floor(F.col("window") / BLOCK_WINDOWS)))
    so_far = lambda group, *order: F.coalesce(
        F.sum("n").over(Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    # Blocks begin where those before them end, counted within ranges of blocks.  Ranges are few
    # enough for one task: each stands for billions of tokens.
    blocks = stretches.groupBy("block", F.floor(F.col("block") / RANGE_BLOCKS).alias("range")).agg(F.sum("n").alias("n"))
    ranges = blocks.groupBy("range").agg(F.sum("n").alias("n")).select("range", so_far([], "range").alias("first"))
    begins = blocks.select("block", "range", so_far(["range"], "block").alias("inside")).join(ranges, "range")
    placed = stretches.withColumn("before", so_far(["block"], "window", "source", "stretch"))
    placed = placed.join(begins.select("block", (F.col("first") + F.col("inside")).alias("begin")), "block")
    return placed.select("source", "stretch", (F.col("begin") + F.col("before")).alias("place"))


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    length: int = 2048,
    window: int = 64 * 2048,
    shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Pack ``doc_id, source, text`` into sequences; one row per piece of a document.

    ``shares`` gives target token shares by source; sources without one, and all when it is
    left out, get their own share of the corpus, so that every window looks like the whole.
    A queue that runs dry leaves its share to the others.

    Null and empty texts give one piece with the end id.  A null source is a source of its
    own.  Repeated ids keep all their rows.  An empty table gives no pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer), end_id.to_bytes(4, "little")
        part, sent = TaskContext.get().partitionId(), {}
        for batch in batches:
            rows, size = [], 0
            for doc_id, source, text in zip(*(values(batch[c]) for c in ("doc_id", "source", "text"))):
                ids = encoder.encode(text or "") + end
                first = sent.get(source, 0)
                sent[source] = first + len(ids) // 4
                rows.append((part, source, doc_id, first, len(ids) // 4, ids))
                size += len(ids)
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema(
        [("part", pa.int32()), ("source", pa.string()), ("doc_id", pa.int64()), ("first", pa.int64()), ("n", pa.int64()), ("ids", pa.binary())]
    )
    encoded = stored(
        docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(
            encode, "part int, source string, doc_id long, first long, n long, ids binary"
        )
    )

    sent = stored(encoded.groupBy("part", "source").agg(F.sum("n").alias("n")))
    totals = sent.groupBy("source").agg(F.sum("n").alias("n"))
    places = stretch_places(stretch_windows(totals, length, window, shares))
    sequences = Sequences(sent.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], length)

    # Each task's part of a queue starts where those of the tasks before end.
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.select("part", "source", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents cut where stretches of their queue end."""
        names = ["source", "stretch", "inside", "doc_id", "start", "doc_tokens", "ids"]
        kinds = [pa.string(), *[pa.int64()] * 5, pa.binary()]
        made = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            rows, size = [], 0
            for doc_id, source, first, ids in zip(*(values(batch[c]) for c in ("doc_id", "source", "first", "ids"))):
                n, at = len(ids) // 4, 0
                while at < n:
                    stretch, inside = divmod(first + at, length)
                    end = min(n, at + length - inside)
                    rows.append((source, stretch, inside, doc_id, at, n, ids[4 * at : 4 * end]))
                    size, at = size + 4 * (end - at), end
                    if size > 1 << 23:
                        yield made(rows)
                        rows, size = [], 0
            if rows:
                yield made(rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"]
        for batch in batches:
            rows = []
            for doc_id, source, start, n, at, ids in zip(*(values(batch[c]) for c in ("doc_id", "source", "start", "doc_tokens", "place", "ids"))):
                done = 0
                for size, sequence, offset in sequences.pieces(at, len(ids) // 4):
                    crc = zlib.crc32(memoryview(ids)[4 * done : 4 * (done + size)])
                    rows.append((doc_id, start + done, size, crc, n, sequence, offset, source))
                    done += size
            if rows:
                columns = list(zip(*rows))
                kinds = [pa.int64()] * 7 + [pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    divided = (
        encoded.join(starts, ["part", "source"])
        .select("doc_id", "source", (F.col("before") + F.col("first")).alias("first"), "ids")
        .mapInArrow(divide, "source string, stretch long, inside long, doc_id long, start long, doc_tokens long, ids binary")
    )
    return (
        divided.join(places, ["source", "stretch"])
        .select("doc_id", "source", "start", "doc_tokens", (F.col("place") + F.col("inside")).alias("place"), "ids")
        .mapInArrow(place, PIECE)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2,048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_text("word_bpe_49k.json"))
