"""Helpers the operators share: input tables, stored intermediate results, tokenizer files."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.sources.inputs import table_path
from nearscore.sources.store import warehouse_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_folder(spark: SparkSession) -> str:
    """A new folder for intermediate results, in the warehouse that the driver and all executors see."""
    return f"{warehouse_root(spark)}/llm-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    The result is computed a single time whatever reads it later, has no lineage, and
    survives the loss of any executor.
    """
    path = shared_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, which tasks get from the driver.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds`` (0 for a null id)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def values(column: pa.Array) -> Iterator:
    """The values of a column as Python objects, one at a time: a batch of long texts is never held twice."""
    return (x.as_py() for x in column)


def text_slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts as UTF-8 bytes (null: empty), in slices of about ``limit`` bytes of whole texts."""
    part, size = [], 0
    for text in values(texts.cast(pa.binary())):
        part.append(text or b"")
        size += len(part[-1])
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part
