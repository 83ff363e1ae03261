"""Dense integer ids 0..n-1 in sort order, without a single-task window.

A plain ``row_number()`` over a global order moves every row into one task.
Here the rows are range-partitioned on the sort key, numbered inside each
partition, and shifted by the row counts of the partitions before them; only
one count per partition is combined globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearscore.sources.store import ensure_checkpoint_dir


def with_dense_ids(df: DataFrame, order_col: str, id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: 0-based position of each row in ``order_col`` order.

    ``order_col`` must be unique.  The numbered rows are checkpointed so that
    a recomputed partition cannot change its numbering.  ``partitions`` fixes
    the number of ranges; by default Spark sizes them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without a partition count the range exchange uses the shuffle setting,
    # and adaptive execution merges neighbouring ranges that are small.
    key = F.col(order_col)
    ranged = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)) - 1
    ).checkpoint()
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
