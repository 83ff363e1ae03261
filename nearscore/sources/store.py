"""Partitioned Parquet tables in a shared warehouse folder.

Every table the jobs produce lives under one root folder on storage that all
executors share.  The root is the session setting ``spark.nearscore.warehouse.dir``
or, when that is unset, a folder inside the cluster's ``spark.checkpoint.dir``.

Partitioned tables are written with dynamic partition overwrite, so a write
replaces exactly the partitions present in the new data and leaves every
other partition untouched.  The partition columns are stored as copies named
``p_<column>``: the real column keeps its exact value inside the files (an
empty string would otherwise come back as null, and text that looks like a
number would come back as one), while the copy gives the folder layout that
readers prune on.

Spark's commit protocol makes each write visible only when it has fully
succeeded; a stopped write leaves nothing behind that a reader would see.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WAREHOUSE_SETTING = "spark.nearscore.warehouse.dir"
PARTITION_PREFIX = "p_"
# Files of a bucketed table.  Two tables join without a shuffle if they have equally many; raise
# it for tables so large that a task should not sort one part in so many of them.
BUCKETS = 64


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder that holds all tables."""
    root = _setting(spark, WAREHOUSE_SETTING)
    if root:
        return root.rstrip("/")
    shared = _setting(spark, "spark.checkpoint.dir")
    if not shared:
        raise ValueError(
            f"set {WAREHOUSE_SETTING} or spark.checkpoint.dir to a folder that all executors share"
        )
    return shared.rstrip("/") + "/nearscore-warehouse"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a checkpoint folder inside the warehouse if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(warehouse_root(spark) + "/_checkpoints")


def dataset_name(data_dir: str) -> str:
    """A stable folder name for the tables derived from one input folder."""
    full = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    base = os.path.basename(full.rstrip("/")) or "data"
    return f"{base}-{hashlib.sha1(full.encode()).hexdigest()[:10]}"


class TableStore:
    """Named Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str, *subfolders: str) -> "TableStore":
        """The store of tables derived from the inputs in ``data_dir``."""
        return cls(spark, "/".join([warehouse_root(spark), dataset_name(data_dir), *subfolders]))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """True when the table's folder exists (checked without reading files)."""
        try:
            self.spark.read.schema("_probe string").parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    # -- writing -----------------------------------------------------------

    def replace(self, df: DataFrame, name: str) -> None:
        """Write the whole table, replacing any earlier version."""
        df.write.mode("overwrite").parquet(self.path(name))

    def discard(self, name: str) -> None:
        """Delete a table that the running job wrote for its own use."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    @staticmethod
    def _keyed(df: DataFrame, cols: list[str], rebalance: bool) -> DataFrame:
        keyed = df.select("*", *[F.col(c).cast("string").alias(PARTITION_PREFIX + c) for c in cols])
        if rebalance:
            # One shuffle so that each partition folder gets a few large files
            # instead of one small file per task; adaptive execution splits a
            # partition that holds too many rows across several tasks.
            keyed = keyed.hint("rebalance", *[PARTITION_PREFIX + c for c in cols])
        return keyed

    def replace_partitions(
        self,
        df: DataFrame,
        name: str,
        partition_by: Iterable[str],
        rebalance: bool = False,
        emptied: DataFrame | None = None,
    ) -> None:
        """Write ``df`` over the partitions it has rows for; keep all others.

        ``emptied`` has the partition columns of further partitions that the write stands
        for: those without rows in ``df`` lose the ones they had.  An overwrite cannot empty
        a folder, so each gets one blank row, which readers skip.
        """
        cols = list(partition_by)
        keyed = self._keyed(df, cols, False)
        if emptied is not None:
            blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema]
            folders = [F.col(c).cast("string").alias(PARTITION_PREFIX + c) for c in cols]
            named = emptied.where(" and ".join(f"{c} <> ''" for c in cols)).select(*cols).distinct()
            keyed = keyed.unionByName(named.select(*blank, *folders))
        if rebalance:
            keyed = keyed.hint("rebalance", *[PARTITION_PREFIX + c for c in cols])
        (
            keyed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*[PARTITION_PREFIX + c for c in cols])
            .parquet(self.path(name))
        )

    def replace_all_partitions(
        self, df: DataFrame, name: str, partition_by: Iterable[str], rebalance: bool = False
    ) -> None:
        """Write a new partitioned table, replacing any earlier version."""
        cols = list(partition_by)
        keyed = self._keyed(df, cols, rebalance)
        (
            keyed.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*[PARTITION_PREFIX + c for c in cols])
            .parquet(self.path(name))
        )

    def append(self, df: DataFrame, name: str, partition_by: Iterable[str] = ()) -> None:
        """Add rows to the table (creating it if needed)."""
        cols = list(partition_by)
        writer = self._keyed(df, cols, False).write.mode("append")
        if cols:
            writer = writer.partitionBy(*[PARTITION_PREFIX + c for c in cols])
        writer.parquet(self.path(name))

    # -- bucketed tables ---------------------------------------------------

    def _bucketed(self, name: str, schema: StructType, key: str, buckets: int) -> str:
        """The name under which this session's catalogue knows a bucketed table.

        The catalogue tells Spark how the files are laid out.  Their folder is named for it, so
        a reader that expects another layout finds no table instead of wrong rows.
        """
        path = self.path(f"{name}-by-{key}-{buckets}")
        table = "nearscore_" + hashlib.sha1(f"{path} {schema.simpleString()}".encode()).hexdigest()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
            f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return table

    def replace_bucketed(self, df: DataFrame, name: str, key: str, buckets: int = BUCKETS) -> None:
        """Write the whole table in ``buckets`` files by the hash of ``key``, replacing any earlier version."""
        table = self._bucketed(name, df.schema, key, buckets)
        df.repartition(buckets, key).sortWithinPartitions(key).write.insertInto(table, overwrite=True)

    def read_bucketed(self, name: str, schema: StructType, key: str, buckets: int = BUCKETS) -> DataFrame:
        """Read a bucketed table; joins and groups on ``key`` need no shuffle."""
        if not self.exists(f"{name}-by-{key}-{buckets}"):
            raise ValueError(f"no table {name} in {buckets} buckets by {key} under {self.root}")
        table = self._bucketed(name, schema, key, buckets)
        self.spark.catalog.refreshTable(table)  # another session may have replaced it
        return self.spark.table(table)

    # -- reading -----------------------------------------------------------

    def read(
        self,
        name: str,
        schema: StructType,
        partition_by: Iterable[str] = (),
        where: Mapping[str, str | list[str]] | None = None,
    ) -> DataFrame:
        """Read a table with its declared schema.

        ``where`` maps partition columns to a value or a list of values; only
        those partitions are listed and scanned.
        """
        cols = list(partition_by)
        full = StructType(
            list(schema.fields) + [StructField(PARTITION_PREFIX + c, StringType(), True) for c in cols]
        )
        df = self.spark.read.schema(full).parquet(self.path(name))
        for c, v in (where or {}).items():
            values = list(v) if isinstance(v, (list, tuple, set)) else [v]
            folder = F.col(PARTITION_PREFIX + c)
            # Empty text is stored in Spark's default partition, read back as null.
            pruned = folder.isin(values) | folder.isNull() if "" in values else folder.isin(values)
            df = df.where(pruned).where(F.col(c).isin(values))
        for c in cols:  # blank rows of emptied partitions
            df = df.where(F.col(PARTITION_PREFIX + c).isNull() | F.col(c).isNotNull())
        return df.select(*schema.fieldNames())
