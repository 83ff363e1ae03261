"""Loads and scoring runs that can stop at any point and be run again.

Each run works in units (a city's listing files; a city and category to
score).  A unit's rows are written with dynamic partition overwrite into the
unit's own partitions, and only then is the unit recorded in a log kept with
the table.  Running again redoes every unit that is not in the log:

* a unit whose write never committed left nothing visible, because Spark
  publishes a write only when it succeeds;
* a unit that was written but not yet recorded is simply written again over
  the same partitions, so no row appears twice.

The list of pending units is metadata (cities, or city-category pairs), not
data rows, so it is small enough to plan batches on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nearscore import schemas
from nearscore.plans.listings import DELIVERED_FILES, LISTINGS_TABLE, delivered_files, read_listings, typed_listings, with_listing_ids
from nearscore.functions.ratings import MIN_STARS
from nearscore.operators.radius_join import MAX_PAIRS_PER_TASK
from nearscore.plans.scoring import (
    RADIUS_M,
    SCORE_PARTITIONS,
    SCORES_TABLE,
    rated_tokens,
    read_scores,
    score_listings_from_tokens,
)
from nearscore.sources.store import TableStore, ensure_checkpoint_dir

LOADED_FILES_LOG = LISTINGS_TABLE + "_loaded_files"
SCORED_PAIRS_LOG = SCORES_TABLE + "_scored_pairs"

_PAIRS = StructType([StructField("city", StringType()), StructField("category", StringType())])
_SCORED = StructType([*_PAIRS.fields, StructField("inputs", StringType())])


def _batches(items: list, size: int | None) -> list[list]:
    if not items:
        return []
    size = size or len(items)
    return [items[i : i + size] for i in range(0, len(items), size)]


def load_listings_resumable(
    store: TableStore,
    rows: DataFrame,
    cities_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Load every listing file that is new or has other lines than recorded, city by city; returns the table.

    A city with any such file is loaded again from all of its files,
    replacing that city's partition.  ``max_batches`` stops the run early
    (the next run continues where it stopped).
    """
    files = delivered_files(rows)
    if store.exists(LOADED_FILES_LOG):
        done = store.read(LOADED_FILES_LOG, DELIVERED_FILES)
        files = files.join(done, DELIVERED_FILES.fieldNames(), "left_anti")
    cities = [r[0] for r in files.select("src_city").distinct().orderBy("src_city").collect()]
    for n, batch in enumerate(_batches(cities, cities_per_batch)):
        if max_batches is not None and n >= max_batches:
            break
        chosen = rows.where(F.col("src_city").isin(batch))
        store.replace_partitions(typed_listings(with_listing_ids(chosen)), LISTINGS_TABLE, ["city"], rebalance=True)
        store.append(delivered_files(chosen), LOADED_FILES_LOG)
    return read_listings(store)


def _content(df: DataFrame) -> str:
    """A text that changes with the rows of ``df``, whatever their order."""
    row = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def score_resumable(
    store: TableStore,
    listings: DataFrame,
    businesses: DataFrame,
    scope: DataFrame,
    pairs_per_batch: int | None = None,
    max_batches: int | None = None,
    radius_m: float = RADIUS_M,
    min_stars: float = MIN_STARS,
    weights: dict[int, int] | None = None,
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Score every (city, category) of ``scope`` not yet recorded; returns the table.

    A pair counts as recorded only for the same listings and businesses, so a run over
    newer ones scores everything again.  Each batch of pairs is scored in one plan and written over its own
    partitions, then recorded.  ``max_batches`` stops the run early.
    """
    # Every scoring step reads the current listings and the rated tokens in several
    # branches: compute both once, into the shared checkpoint folder.
    ensure_checkpoint_dir(scope.sparkSession)
    places = listings.select("listing_id", "city", "latitude", "longitude").checkpoint()
    tokens = rated_tokens(businesses, min_stars, weights).checkpoint()
    version = "-".join(_content(df) for df in (places, tokens))
    pairs = scope.select("city", "category").distinct()
    if store.exists(SCORED_PAIRS_LOG):
        done = store.read(SCORED_PAIRS_LOG, _SCORED).where(F.col("inputs") == version)
        pairs = pairs.join(done, ["city", "category"], "left_anti")
    pending = [(r[0], r[1]) for r in pairs.orderBy("city", "category").collect()]
    spark = scope.sparkSession
    batches = _batches(pending, pairs_per_batch)
    if max_batches is not None:
        batches = batches[:max_batches]
    for batch in batches:
        batch_scope = spark.createDataFrame(batch, _PAIRS)
        scores = score_listings_from_tokens(
            places, tokens, batch_scope, radius_m, max_pairs_per_task=max_pairs_per_task
        )
        store.replace_partitions(
            scores.select(*schemas.LISTING_SCORES.fieldNames()), SCORES_TABLE, SCORE_PARTITIONS, rebalance=True,
            emptied=batch_scope,
        )
        store.append(batch_scope.withColumn("inputs", F.lit(version)), SCORED_PAIRS_LOG)
    return read_scores(store)
