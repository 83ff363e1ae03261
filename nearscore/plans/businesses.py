"""Business normalisation: one business table plus a category dictionary,
a business-category bridge and a point table.

The business file has one JSON line per business, with repeated lines as
exact copies.  Categories arrive as one text field; they are split into
tokens exactly (see :mod:`nearscore.functions.categories`), and a token
repeated in one list is kept as often as it appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearscore import schemas
from nearscore.functions.categories import split_categories
from nearscore.functions.geo import is_located, wkt_point
from nearscore.functions.ratings import above_min_stars, bucket_weight, rating_bucket
from nearscore.operators.dense_ids import with_dense_ids
from nearscore.operators.keyed import one_row_per_key
from nearscore.sources.store import TableStore

BUSINESSES_TABLE = "businesses"
DICTIONARY_TABLE = "categories"
BRIDGE_TABLE = "business_categories"
POINTS_TABLE = "business_points"

# The categories the search page offers.
OFFERED_CATEGORIES = ("Restaurants", "Shopping", "Pubs", "Chinese", "Italian")


# Business fields that scoring reads.
SCORING_FIELDS = ("city", "latitude", "longitude", "stars", "categories")


def distinct_businesses(rows: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per business_id (repeated lines are copies).

    ``columns`` keeps only those fields and collapses copies with a hash
    aggregate (see :func:`one_row_per_key`).
    """
    return one_row_per_key(rows, ["business_id"], columns)


def business_table(businesses: DataFrame) -> DataFrame:
    """The stored business columns, values exactly as in the input."""
    return businesses.select(*schemas.BUSINESSES.fieldNames())


def category_tokens(businesses: DataFrame) -> DataFrame:
    """One row per token occurrence: business_id, 1-based position, category."""
    return businesses.select(
        "business_id", F.posexplode(split_categories(F.col("categories"))).alias("pos", "category")
    ).select("business_id", (F.col("pos") + 1).cast("int").alias("position"), "category")


def category_dictionary(tokens: DataFrame) -> DataFrame:
    """Every distinct token with a dense id from 0, in token order."""
    names = tokens.select(F.col("category").alias("name")).distinct()
    return with_dense_ids(names, "name", "id").select("id", "name")


def category_bridge(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per token occurrence with the dictionary id of its token."""
    return tokens.join(
        dictionary.select(F.col("name").alias("category"), F.col("id").alias("category_id")),
        "category",
        "inner",
    ).select("business_id", "category", "category_id")


def business_points(businesses: DataFrame) -> DataFrame:
    """Located businesses as points, longitude first, with well-known text."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return businesses.where(is_located(lat, lon)).select(
        "business_id", lon.alias("lon"), lat.alias("lat"), wkt_point(lon, lat).alias("wkt")
    )


def rating_weights(businesses: DataFrame) -> DataFrame:
    """Each business's rating, half-star bucket and score weight."""
    bucket = rating_bucket(F.col("stars"))
    return businesses.select(
        "business_id", "stars", bucket.alias("bucket"), bucket_weight(bucket).alias("weight")
    )


def qualifying_businesses(businesses: DataFrame, scope: DataFrame) -> DataFrame:
    """Token occurrences of located businesses rated above 3 whose
    (city, token) is an offered (city, category) pair."""
    lat, lon = F.col("latitude"), F.col("longitude")
    rated = businesses.where(above_min_stars(F.col("stars")) & is_located(lat, lon))
    tokens = rated.select(
        "business_id",
        "city",
        "stars",
        lon.alias("lon"),
        lat.alias("lat"),
        F.explode(split_categories(F.col("categories"))).alias("category"),
    )
    pairs = scope.select("city", "category").distinct()
    return tokens.join(pairs, ["city", "category"], "left_semi").select(
        "business_id",
        "city",
        "category",
        "stars",
        bucket_weight(rating_bucket(F.col("stars"))).alias("weight"),
        "lon",
        "lat",
    )


def normalise_businesses(store: TableStore, rows: DataFrame) -> DataFrame:
    """Build and store the four business tables; returns the stored business table.

    Every table is replaced as a whole, so running again on the same input
    gives the same four tables.  The deduplicated businesses are written
    first and the side tables are built from that stored copy, so the input
    is deduplicated once.
    """
    businesses = distinct_businesses(rows)
    store.replace(businesses, "_business_rows_distinct")
    distinct = store.read("_business_rows_distinct", schemas.BUSINESS_ROWS)
    store.replace(business_table(distinct), BUSINESSES_TABLE)
    tokens = category_tokens(distinct)
    store.replace(category_dictionary(tokens), DICTIONARY_TABLE)
    dictionary = store.read(DICTIONARY_TABLE, schemas.CATEGORY_DICTIONARY)
    store.replace(category_bridge(tokens, dictionary), BRIDGE_TABLE)
    store.replace(business_points(distinct), POINTS_TABLE)
    return store.read(BUSINESSES_TABLE, schemas.BUSINESSES)
