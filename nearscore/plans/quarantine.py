"""Loads that set broken lines aside instead of loading nulls.

Each delivered file is parsed once.  Intact lines become listings and businesses; broken ones
are stored with their file and the reason, next to a count of both for every file.  A file that
is delivered again, mended perhaps, takes the place of its earlier version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from nearscore import schemas
from nearscore.plans.businesses import normalise_businesses
from nearscore.plans.listings import FILE_KEY, store_deliveries, stored_manifest
from nearscore.sources import files
from nearscore.sources.store import TableStore

BROKEN_TABLE = "broken_lines"
COUNTS_TABLE = "delivered_file_counts"

_CHECKS = [StructField("path", StringType()), StructField("_broken", StringType())]
_LOAD = [StructField("source", StringType()), StructField("path", StringType()), StructField("checked_at", TimestampType())]
_BROKEN = StructType([*_LOAD, StructField("reason", StringType()), StructField("line", StringType())])
_COUNTS = StructType([*_LOAD, StructField("loaded", LongType()), StructField("broken", LongType())])
LISTING_REASON = "the number of fields differs from the header"
BUSINESS_REASON = "not one complete JSON object"


def load_checked_files(store: TableStore, manifest: DataFrame, business_path: str) -> DataFrame:
    """Load listing CSV files and a business JSON Lines file; returns the broken lines.

    ``manifest`` has ``path, src_city, src_date, loaded_at`` for each listing file.  Writes the
    typed listings and the four business tables from the intact lines.  A quote that is never
    closed makes one broken record of all that follows it in its file.
    """
    spark = store.spark
    manifest = stored_manifest(store, manifest)
    store.replace(files.read_listing_files(spark, manifest, broken="_broken"), "checked_listing_lines")
    store.replace(files.read_checked_business_json(spark, business_path, "_broken"), "checked_business_lines")
    listings = store.read("checked_listing_lines", StructType([*schemas.LISTING_ROWS, *_CHECKS]))
    businesses = store.read("checked_business_lines", StructType([*schemas.BUSINESS_ROWS, *_CHECKS]))

    intact = listings.where("_broken is null").select(*schemas.LISTING_ROWS.fieldNames())
    delivered = manifest.select(*[F.col(c).cast(schemas.LISTING_ROWS[c].dataType) for c in FILE_KEY])
    silent = delivered.join(intact.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti")
    store_deliveries(store, intact, silent.select(*[F.col(c).cast("string") for c in FILE_KEY]).withColumnRenamed("src_city", "city"))
    normalise_businesses(store, businesses.where("_broken is null").select(*schemas.BUSINESS_ROWS.fieldNames()))

    now = F.lit(dt.datetime.now(dt.timezone.utc)).alias("checked_at")
    checked = lambda lines, source: lines.select(F.lit(source).alias("source"), "path", now, "_broken")
    lines = checked(listings, "listing").union(checked(businesses, "business"))
    reason = F.when(F.col("source") == "listing", LISTING_REASON).otherwise(BUSINESS_REASON)
    broken = lines.where("_broken is not null").select("source", "path", "checked_at", reason.alias("reason"), F.col("_broken").alias("line"))
    store.append(broken, BROKEN_TABLE)
    # Counts are stored last: without them, the broken lines of a load that stopped do not count.
    is_broken = F.col("_broken").isNotNull().cast("long")
    each = lines.select("source", "path", "checked_at", (1 - is_broken).alias("loaded"), is_broken.alias("broken"))
    nothing = F.lit(0).cast("long")
    named = manifest.select(F.lit("listing"), files.plain_path(F.col("path")), now, nothing, nothing)
    counts = each.union(named).groupBy("source", "path", "checked_at").agg(F.sum("loaded").alias("loaded"), F.sum("broken").alias("broken"))
    store.append(counts, COUNTS_TABLE)
    return read_broken_lines(store)


def read_file_counts(store: TableStore) -> DataFrame:
    """``source, path, checked_at, loaded, broken`` of each file when it was last loaded."""
    counts = store.read(COUNTS_TABLE, _COUNTS)
    last = counts.groupBy("source", "path").agg(F.max("checked_at").alias("checked_at"))
    return counts.join(last, ["source", "path", "checked_at"], "left_semi")


def read_broken_lines(store: TableStore) -> DataFrame:
    """``source, path, checked_at, reason, line``: the broken lines of each file when it was last loaded."""
    return store.read(BROKEN_TABLE, _BROKEN).join(read_file_counts(store), ["source", "path", "checked_at"], "left_semi")


def quarantined(broken: DataFrame) -> DataFrame:
    """Broken lines with the name of their file, without its folder."""
    return broken.select("source", F.substring_index("path", "/", -1).alias("file"), "reason", "line")
