"""Token files: the ids of every document, in document order, as ORC.

One row per document holds its ids as an integer list, which ORC run-length encodes.
The files are in ascending order of document id, so stripe and row-index statistics,
and a Bloom filter on the id, let a reader skip what it does not want; stripes are read
in parallel.  Every row also says where it starts within its part; adding the lengths of
the parts before gives its place in the whole corpus without any global sort or scan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, shared_folder, tokenizer_text, values
from nearscore.llm.word_encoder import worker_encoder

ROW = "part int, doc_id long, part_start long, n_tokens int, ids array<int>"
ROWS_PER_INDEX_ENTRY = 1000
IDS_PER_BATCH = 1 << 21


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``doc_id, text`` and write the ids, each document ended by ``end_id``.

    A null or empty text gives the end id alone.  Rows with a null id come first; repeated
    ids keep all their rows.  Other columns are ignored.  An empty table gives an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer), end_id.to_bytes(4, "little")
        part, start = TaskContext.get().partitionId(), 0

        def rows(doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
            nonlocal start
            lengths = np.array([len(x) // 4 for x in ids], np.int32)
            ends = np.cumsum(lengths, dtype=np.int64)
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            columns = [
                np.full(len(ids), part, np.int32), pa.array(doc_ids, pa.int64()), start + ends - lengths, lengths,
                pa.ListArray.from_arrays(offsets, values),
            ]
            start += int(ends[-1])
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "doc_id", "part_start", "n_tokens", "ids"])

        for batch in batches:
            doc_ids, ids, size = [], [], 0
            for doc_id, text in zip(values(batch["doc_id"]), values(batch["text"])):
                doc_ids.append(doc_id)
                ids.append(encoder.encode(text or "") + end)
                size += len(ids[-1]) // 4
                if size >= IDS_PER_BATCH:
                    yield rows(doc_ids, ids)
                    doc_ids, ids, size = [], [], 0
            if ids:
                yield rows(doc_ids, ids)

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, ROW)
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents, or of ``doc_ids`` only.

    ``start`` counts the ids of all documents before.  A choice of ids is pushed down to
    the files' statistics and Bloom filters.
    """
    rows = spark.read.schema(ROW).orc(path)
    # One row per file: the window over them is small whatever the corpus holds.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(list(doc_ids)))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long"), "ids"
    )


def ids_crc32(ids: str | Column) -> Column:
    """Unsigned crc32 of the ids as little-endian unsigned 32-bit integers."""

    def crc32(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes())).astype("int64")

    return F.pandas_udf(crc32, "long")(ids)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of ``documents`` and return what they hold, per document."""
    path = shared_folder(spark)
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_text("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
