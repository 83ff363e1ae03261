"""Listing files: typed load, per-city reload, current snapshot, checks.

Listing files are CSV records with every field as text, one file per city
and monthly snapshot.  The loader's city argument, not the file, says which
city a line belongs to.  Lines repeat, files are delivered twice, and files
arrive late, after newer snapshots of the same city.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType, StringType, StructField, StructType

from nearscore import schemas
from nearscore.functions.geo import is_located
from nearscore.functions.text import content_hash, decimal_text_to_double, integer_text_to_int
from nearscore.operators.keyed import newest_per_key
from nearscore.sources import files
from nearscore.sources.store import TableStore, ensure_checkpoint_dir

LISTINGS_TABLE = "listings"
CURRENT_TABLE = "current_listings"
MERGED_FILES_LOG = "current_listings_merged_files"
MERGE_STATE_LOG = "current_listings_merges"
MERGE_ORDER = ["src_date", "loaded_at"]
MERGES = "current_listings_prepared"
_MERGE_STATE = StructType(
    [
        StructField("merge_id", StringType()),
        StructField("state", StringType()),
        StructField("cities", ArrayType(StringType())),
    ]
)
REPORT_TABLE = "listing_file_report"
HISTORY_TABLE = "listing_history"

FILE_KEY = ("src_city", "src_date", "loaded_at")
# A delivered file, how many lines it had, and a number that changes with them.
DELIVERED_FILES = StructType(
    [
        *(schemas.LISTING_ROWS[name] for name in FILE_KEY),
        StructField("lines", LongType()),
        StructField("content", DecimalType(38, 0)),
    ]
)
MANIFEST_TABLE = "delivered_manifest"
LINES_TABLE = "delivered_lines"
# Copies of one line that are numbered together.
_COPIES = 100_000


# Each typed listing column: the raw fields it reads and how it reads them.
_TYPED = {
    "name": (("name",), lambda: F.col("name")),
    "city": (("src_city",), lambda: F.col("src_city")),
    "latitude": (("latitude",), lambda: decimal_text_to_double(F.col("latitude"))),
    "longitude": (("longitude",), lambda: decimal_text_to_double(F.col("longitude"))),
    "price": (("price",), lambda: integer_text_to_int(F.col("price"))),
    "number_of_reviews": (("number_of_reviews",), lambda: integer_text_to_int(F.col("number_of_reviews"))),
    "src_date": (("src_date",), lambda: F.col("src_date")),
    "loaded_at": (("loaded_at",), lambda: F.col("loaded_at")),
}


# Fields that the stored tables leave out.
_FURTHER = {"room_type": (("room_type",), lambda: F.col("room_type"))}


def _listing_id() -> Column:
    return F.col("id").try_cast("bigint").alias("listing_id")


def with_listing_ids(rows: DataFrame) -> DataFrame:
    """Listing lines whose ``id`` is never null: lines without one get a number of their own.

    The number is negative, unlike those in files, and made from the line's content, its file and, among equal
    lines of the file, its place.  It is therefore the same whenever and next to whatever the file is loaded.
    A text that is no number stays the id of one listing and becomes a number by itself.  Two of a
    billion such numbers are equal with a probability of one in 20.
    """
    number, sign = F.col("id").try_cast("bigint"), F.lit(-(1 << 63))
    unusable = rows.where(number.isNull())
    if unusable.isEmpty():
        return rows
    nameless = F.coalesce(F.trim("id"), F.lit("")) == ""
    # The first condition follows from the second, but only it lets a scan skip stored parts that have no ids at all.
    named = rows.where(F.col("id").isNotNull() & (number.isNotNull() | ~nameless))
    text = content_hash(["id"]).bitwiseOR(sign).cast("string")
    named = named.withColumn("id", F.when(number.isNotNull(), F.col("id")).otherwise(text))
    # Equal lines are counted, not gathered, and their copies numbered from the count.
    fields = [c for c in rows.columns if c != "id"]
    counted = rows.where(nameless).groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / _COPIES))).alias("_block")
    copies = F.explode(F.sequence(F.col("_block") * _COPIES, F.least("_n", (F.col("_block") + 1) * _COPIES) - 1)).alias("_copy")
    numbered = counted.select("*", blocks).select("*", copies)
    own = content_hash([*sorted(fields), "_copy"]).bitwiseOR(sign).cast("string")
    return named.unionByName(numbered.withColumn("id", own).select(*rows.columns))


def typed_listings(rows: DataFrame) -> DataFrame:
    """One typed row per listing line; the city is the file's ``src_city``.

    Repeated lines stay repeated.  Coordinates read trimmed decimal text,
    prices and review counts read truncated integer text; anything else is
    null, never an error.
    """
    return rows.select(_listing_id(), *[read().alias(name) for name, (_, read) in _TYPED.items()])


def city_listings(rows: DataFrame, city: str) -> DataFrame:
    """Typed lines of one city's files, with the city taken from the argument."""
    return typed_listings(rows.where(F.col("src_city") == F.lit(city))).withColumn(
        "city", F.lit(city)
    )


def write_listings(
    store: TableStore, listings: DataFrame, append: bool = False, city: str | None = None
) -> DataFrame:
    """Store typed listings partitioned by city.

    The cities in ``listings`` are replaced as a whole, in one write, and so is ``city`` even
    when it has no listings; all other cities keep their rows.  With ``append`` the rows are
    added to whatever the cities hold, so loading the same files twice stores them
    twice.  Returns the stored table.
    """
    if append:
        store.append(listings, LISTINGS_TABLE, ["city"])
    else:
        emptied = store.spark.createDataFrame([(city,)], "city string") if city else None
        store.replace_partitions(listings, LISTINGS_TABLE, ["city"], rebalance=True, emptied=emptied)
    return read_listings(store)


def replace_listings(store: TableStore, listings: DataFrame) -> DataFrame:
    """Store typed listings as the whole table: cities without listings are gone."""
    store.replace_all_partitions(listings, LISTINGS_TABLE, ["city"], rebalance=True)
    return read_listings(store)


def load_listing_files(store: TableStore, manifest: DataFrame) -> DataFrame:
    """Load delivered listing CSV files (see :func:`files.read_listing_files`)
    into the listings table; the cities in the manifest are replaced."""
    rows = files.read_listing_files(store.spark, manifest)
    return write_listings(store, typed_listings(with_listing_ids(rows)))


def stored_manifest(store: TableStore, manifest: DataFrame) -> DataFrame:
    """The manifest of delivered files as a stored table.

    A load needs it several times, and making it may take a look through all the files.  Spark knows the
    size of the stored one, so that a short manifest joins the lines without a shuffle of them.
    """
    store.replace(manifest, MANIFEST_TABLE)
    return store.read(MANIFEST_TABLE, manifest.schema)


def load_deliveries(store: TableStore, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load delivered CSV files into the listings table, one part per file; returns the lines and the table.

    A file loaded again replaces itself, so files may come in any order and repeatedly.
    """
    manifest = stored_manifest(store, manifest)
    store.replace(files.read_listing_files(store.spark, manifest), LINES_TABLE)  # parsed once
    return store_deliveries(store, store.read(LINES_TABLE, schemas.LISTING_ROWS))


def store_deliveries(store: TableStore, rows: DataFrame, emptied: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the lines of delivered files in the listings table, one part per file; returns the lines and the table.

    ``emptied`` has the ``city, src_date, loaded_at`` of files without lines, as text.
    """
    lines = with_listing_ids(rows)
    parts = ["city", "src_date", "loaded_at"]
    store.replace_partitions(typed_listings(lines), LISTINGS_TABLE, parts, rebalance=True, emptied=emptied)
    return lines, store.read(LISTINGS_TABLE, schemas.LISTINGS, parts)


def delivered_files(rows: DataFrame) -> DataFrame:
    """One row per delivered file of listing lines, see ``DELIVERED_FILES``."""
    fields = [c for c in schemas.LISTING_FILE_FIELDS if c in rows.columns]
    content = F.sum(content_hash(fields).cast("decimal(20,0)")).cast("decimal(38,0)")
    return rows.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("lines"), content.alias("content"))


def read_listings(store: TableStore, city: str | None = None) -> DataFrame:
    where = {"city": city} if city is not None else None
    return store.read(LISTINGS_TABLE, schemas.LISTINGS, ["city"], where)


def typed_columns(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``listing_id`` and the named columns, read from the text fields of listing lines."""
    readers = _TYPED | _FURTHER
    return lines.select("listing_id", *[readers[name][1]().alias(name) for name in columns])


def current_listings(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest version of every listing.

    For each id the line with the latest ``src_date`` wins, then the latest
    ``loaded_at``; lines equal on both are copies.  The result does not
    depend on the order in which files arrive.

    The text fields are read as numbers only for the winning lines, after
    the reduction, so a listing repeated in many snapshots is parsed once.
    ``columns`` limits the result to ``listing_id`` and the named columns, so
    that the scan reads only the fields a job needs (the newest line is
    carried as one value, which column pruning cannot look into).
    """
    keep = schemas.CURRENT_LISTINGS.fieldNames()[1:] if columns is None else list(columns)
    readers = _TYPED | _FURTHER
    raw = list(dict.fromkeys([f for name in keep for f in readers[name][0]] + MERGE_ORDER))
    newest = newest_per_key(rows.select(_listing_id(), *raw), ["listing_id"], MERGE_ORDER)
    return typed_columns(newest, keep)


def listings_as_of(rows: DataFrame, before: str, columns: list[str] | None = None) -> DataFrame:
    """The current listings as they stood before a date: only snapshots
    dated earlier than ``before`` (``YYYY-MM-DD``) count, however late their
    files arrived."""
    return current_listings(rows.where(F.col("src_date") < F.lit(before).cast("date")), columns)


def latest_snapshot_months(rows: DataFrame, n: int = 2) -> list[str]:
    """First days of the ``n`` latest months with a snapshot, newest first.

    A short list of dates (metadata), gathered to parameterise a comparison.
    """
    month = F.trunc(F.col("src_date"), "month")
    found = rows.select(month.alias("m")).distinct().orderBy(F.col("m").desc()).limit(n).collect()
    return [r[0].isoformat() for r in found]


def read_current(store: TableStore, city: str | None = None) -> DataFrame:
    where = {"city": city} if city is not None else None
    return store.read(CURRENT_TABLE, schemas.CURRENT_LISTINGS, ["city"], where)


def _finish_stopped_merges(store: TableStore) -> None:
    """Publish again what a merge had prepared when it stopped, and close it."""
    if not store.exists(MERGE_STATE_LOG):
        return
    state = store.read(MERGE_STATE_LOG, _MERGE_STATE)
    done = state.where("state = 'done'").select("merge_id")
    for row in state.where("state = 'started'").join(done, "merge_id", "left_anti").collect():
        _publish_merge(store, row["merge_id"], row["cities"])


def _record_merge_state(store: TableStore, merge_id: str, state: str, cities: list[str]) -> None:
    store.append(store.spark.createDataFrame([(merge_id, state, cities)], _MERGE_STATE), MERGE_STATE_LOG)


def _publish_merge(store: TableStore, merge_id: str, cities: list[str]) -> None:
    """Replace the cities of a prepared merge in the current-listings table, and close it."""
    merged = store.read(f"{MERGES}/{merge_id}", schemas.CURRENT_LISTINGS)
    emptied = store.spark.createDataFrame([(c,) for c in cities], "city string")
    store.replace_partitions(merged, CURRENT_TABLE, ["city"], rebalance=True, emptied=emptied)
    _record_merge_state(store, merge_id, "done", cities)


def upsert_current(store: TableStore, incoming: DataFrame) -> None:
    """Merge typed listing lines into the current-listings table on listing_id.

    The table is partitioned by city.  Only the cities of the incoming
    listings (and any city an incoming listing is stored under now) are read,
    merged and written back; every other city stays as it is.  For each
    listing the line with the latest snapshot date, then load time, wins.
    That rule does not depend on arrival order and is idempotent, so late
    files and replayed batches are harmless.

    A merge first writes the new content of its cities beside the table, then
    records its start, replaces the cities and records its end.  If it stops in
    between, the next merge replaces the same cities from that copy before it
    does anything else, so no stored listing is lost.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)
    _finish_stopped_merges(store)
    cols = schemas.CURRENT_LISTINGS.fieldNames()
    batch = newest_per_key(incoming.select(*cols), ["listing_id"], MERGE_ORDER).checkpoint()
    touched, merged = batch.select("city"), batch
    if store.exists(CURRENT_TABLE):
        # Cities to rewrite: those of the incoming listings, and those the same
        # listings are stored under now (a listing may change city).
        stored = read_current(store)
        touched = touched.union(stored.join(batch.select("listing_id"), "listing_id", "left_semi").select("city"))
    cities = [r[0] for r in touched.distinct().collect()]  # a short list
    if store.exists(CURRENT_TABLE):
        old = store.read(CURRENT_TABLE, schemas.CURRENT_LISTINGS, ["city"], {"city": cities})
        # Where a file was delivered again with other lines, the later delivery holds.
        both = old.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        merged = newest_per_key(both, ["listing_id"], [*MERGE_ORDER, "_new"]).drop("_new")
    merge_id = uuid.uuid4().hex
    store.replace(merged, f"{MERGES}/{merge_id}")
    _record_merge_state(store, merge_id, "started", cities)
    _publish_merge(store, merge_id, cities)
    store.discard(f"{MERGES}/{merge_id}")


def merge_current_listings(store: TableStore, rows: DataFrame) -> DataFrame:
    """Upsert listing files into the stored current-listings table.

    Files already merged are skipped, unless their lines have changed since; the rest are
    merged on ``listing_id`` into the cities they touch (see :func:`upsert_current`).  A late
    file never replaces a newer snapshot, and a listing missing from later files keeps
    its last values.  A line without an id is a listing of its own.  Returns the stored table.
    """
    files = delivered_files(rows)
    if store.exists(MERGED_FILES_LOG) and store.exists(CURRENT_TABLE):
        done = store.read(MERGED_FILES_LOG, DELIVERED_FILES)
        pending_files = files.join(done, DELIVERED_FILES.fieldNames(), "left_anti").checkpoint()
        _finish_stopped_merges(store)
        if pending_files.isEmpty():
            return read_current(store)
        pending = rows.join(pending_files.select(*FILE_KEY), list(FILE_KEY), "left_semi")
    else:
        # All files are new.  Lines that lack a part of their file's key belong to none, as in the join above.
        pending_files = files
        pending = rows.where(" and ".join(f"{c} is not null" for c in FILE_KEY))
    upsert_current(store, typed_listings(with_listing_ids(pending)))
    store.append(pending_files, MERGED_FILES_LOG)
    return read_current(store)


def listing_history(rows: DataFrame) -> DataFrame:
    """What each listing looked like, from when to when, from the monthly snapshots of its city.

    A row stands for successive snapshots that hold the listing with the same values; ``valid_to`` is the date of
    the first snapshot without them, null while they last.  A snapshot that lacks the listing ends its row.
    """
    values = ["name", "latitude", "longitude", "price", "number_of_reviews"]
    lines = with_listing_ids(rows).select(_listing_id(), "src_city", "src_date", "loaded_at", *values)
    seen = typed_columns(newest_per_key(lines, ["listing_id", "src_city", "src_date"], ["loaded_at"]), ["city", "src_date", *values])
    # Dates of a city are few, so numbering them takes no large window.
    of_city = Window.partitionBy("city").orderBy("src_date")
    snapshots = rows.select(F.col("src_city").alias("city"), "src_date").distinct()
    snapshots = snapshots.select("*", F.row_number().over(of_city).alias("_n"), F.lead("src_date").over(of_city).alias("_next"))
    own = Window.partitionBy("listing_id", "city").orderBy("src_date")
    seen = seen.join(snapshots, ["city", "src_date"]).withColumn("_values", F.struct(*values))
    follows = F.lag("_values").over(own).eqNullSafe(F.col("_values")) & (F.lag("_n").over(own) == F.col("_n") - 1)
    seen = seen.withColumn("_starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
    runs = seen.withColumn("_run", F.sum("_starts").over(own)).groupBy("listing_id", "city", "_run")
    runs = runs.agg(F.first("_values").alias("_values"), F.min("src_date").alias("valid_from"), F.max_by("_next", "src_date").alias("valid_to"))
    return runs.select("listing_id", "city", "_values.*", "valid_from", "valid_to")


def coordinate_casts(rows: DataFrame) -> DataFrame:
    """Each distinct coordinate text of the listing files and the number it reads as."""
    texts = rows.select(F.col("latitude").alias("text")).union(
        rows.select(F.col("longitude").alias("text"))
    )
    return (
        texts.where(F.col("text").isNotNull())
        .distinct()
        .select("text", decimal_text_to_double(F.col("text")).alias("value"))
    )


def integer_casts(rows: DataFrame) -> DataFrame:
    """Each distinct price or review-count text and the integer it reads as."""
    texts = rows.select(F.col("price").alias("text")).union(
        rows.select(F.col("number_of_reviews").alias("text"))
    )
    return (
        texts.where(F.col("text").isNotNull())
        .distinct()
        .select("text", integer_text_to_int(F.col("text")).alias("value"))
    )


def file_report(rows: DataFrame) -> DataFrame:
    """One check row per delivered file (``src_city, src_date, loaded_at``).

    ``repeated_lines`` counts lines beyond the first copy of each whole row;
    ``missing_point`` lines without a usable point; ``missing_price`` lines
    whose price does not read as an integer; ``late`` files were loaded
    after a newer snapshot of their city; ``redelivered`` files share city
    and snapshot date with another delivery.
    """
    lat = decimal_text_to_double(F.col("latitude"))
    lon = decimal_text_to_double(F.col("longitude"))
    flagged = rows.select(
        "*",
        (~is_located(lat, lon)).cast("int").alias("_no_point"),
        integer_text_to_int(F.col("price")).isNull().cast("int").alias("_no_price"),
    )
    # Whole-row copies collapse first; grouping treats nulls as equal.
    distinct_rows = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = distinct_rows.groupBy(*FILE_KEY).agg(
        F.sum("_copies").alias("lines"),
        F.count_distinct("id").alias("listings"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_lines"),
        F.sum(F.col("_copies") * F.col("_no_point")).alias("missing_point"),
        F.sum(F.col("_copies") * F.col("_no_price")).alias("missing_price"),
    )
    day = F.unix_date(F.col("src_date"))
    newer = Window.partitionBy("src_city").orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    same_snapshot = Window.partitionBy("src_city", "src_date")
    return per_file.select(
        *FILE_KEY,
        F.col("lines").cast("bigint").alias("lines"),
        F.col("listings").cast("bigint").alias("listings"),
        F.col("repeated_lines").cast("bigint").alias("repeated_lines"),
        F.col("missing_point").cast("bigint").alias("missing_point"),
        F.col("missing_price").cast("bigint").alias("missing_price"),
        F.coalesce(F.min("loaded_at").over(newer) < F.col("loaded_at"), F.lit(False)).alias("late"),
        (F.count(F.lit(1)).over(same_snapshot) > 1).alias("redelivered"),
    )
