"""Proximity scores of listings.

    score(listing, category) = sum of weight(business) over every business b
        and every occurrence of the category among b's tokens, where b is in
        the listing's city (exact text), rated above 3, and at most 500 m
        from the listing on the WGS84 ellipsoid.

Weights come from half-star buckets (5 stars: 1000, 4.5: 100, 4: 10,
3.5: 1).  A listing with no point, or with no such business, scores 0.

The whole table is one lazy plan: the radius sums add up the businesses near
each listing, and listings without any pair get their zero rows
from the last aggregate (they are unioned in as zero contributions), so the
zero-filling costs no extra join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearscore import schemas
from nearscore.functions.categories import split_categories
from nearscore.functions.ratings import BUCKET_WEIGHTS, MIN_STARS, above_min_stars, bucket_weight, rating_bucket
from nearscore.operators.nearest_join import nearest_join
from nearscore.operators.radius_join import MAX_PAIRS_PER_TASK, radius_join
from nearscore.operators.radius_sums import radius_sums
from nearscore.sources.store import TableStore

RADIUS_M = 500.0
SCORES_TABLE = "listing_scores"
SCORE_PARTITIONS = ("category", "city")


def rated_tokens(
    businesses: DataFrame,
    min_stars: float = MIN_STARS,
    weights: dict[int, int] | None = None,
) -> DataFrame:
    """Token occurrences of businesses rated above ``min_stars`` whose weight is not 0.

    Columns: business_id, city, latitude, longitude, category, weight.
    Businesses with weight 0 cannot change a score and are left out early.
    """
    w = bucket_weight(rating_bucket(F.col("stars")), weights)
    return (
        businesses.where(above_min_stars(F.col("stars"), min_stars))
        .select(
            "business_id",
            "city",
            "latitude",
            "longitude",
            w.alias("weight"),
            F.explode(split_categories(F.col("categories"))).alias("category"),
        )
        .where(F.col("weight") != 0)
    )


def scored_pairs(
    listings: DataFrame,
    tokens: DataFrame,
    radius_m: float = RADIUS_M,
    probe: str = "listings",
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """(listing_id, city, category, weight) for every listing near rated tokens.

    The weights of a listing and category add up to its score; they come in three rows at most.
    ``probe`` names the side that is listed under every grid cell its radius
    touches (up to eight rows per point); pick the smaller one.
    ``max_pairs_per_task`` is passed to :func:`radius_sums`.
    """
    if probe not in ("listings", "tokens"):
        raise ValueError("probe must be 'listings' or 'tokens'")
    near = radius_sums(
        listings.select("listing_id", "city", "latitude", "longitude"), tokens.select("city", "latitude", "longitude", "category", "weight"),
        radius_m, ["city"], "category", "weight", repeated="points" if probe == "listings" else "valued",
        max_pairs_per_task=max_pairs_per_task,
    )
    return near.select("listing_id", "city", "category", "weight")


def score_listings(
    listings: DataFrame,
    businesses: DataFrame,
    scope: DataFrame,
    radius_m: float = RADIUS_M,
    min_stars: float = MIN_STARS,
    weights: dict[int, int] | None = None,
    probe: str = "tokens",
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Scores of every listing of a scope city for every category offered there.

    ``listings``: current listings (listing_id, city, latitude, longitude).
    ``businesses``: one row per business with city, coordinates, stars and
    categories.  ``scope``: the (city, category) pairs to score.  Zero
    scores are included.
    """
    return score_listings_from_tokens(
        listings, rated_tokens(businesses, min_stars, weights), scope, radius_m, probe, max_pairs_per_task
    )


def score_listings_from_tokens(
    listings: DataFrame,
    tokens: DataFrame,
    scope: DataFrame,
    radius_m: float = RADIUS_M,
    probe: str = "tokens",
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Scores from rated token occurrences (see :func:`rated_tokens` and
    :func:`rated_tokens_from_tables`).

    Tokens restricted to the scope's categories and to businesses that can
    add to a score are usually fewer than the listings, so they are the side
    repeated per grid cell by default.
    """
    pairs = scope.select("city", "category").distinct()
    in_scope = listings.join(pairs.select("city").distinct(), "city", "left_semi")
    contributions = scored_pairs(
        in_scope, tokens.join(pairs, ["city", "category"], "left_semi"), radius_m, probe, max_pairs_per_task
    )
    zeros = in_scope.select("listing_id", "city").join(pairs, "city").select(
        "listing_id", "city", "category", F.lit(0).cast("bigint").alias("weight")
    )
    return (
        zeros.unionByName(contributions)
        .groupBy("listing_id", "city", "category")
        .agg(F.sum("weight").cast("bigint").alias("score"))
    )


def rated_tokens_from_tables(
    businesses: DataFrame,
    bridge: DataFrame,
    points: DataFrame,
    min_stars: float = MIN_STARS,
    weights: dict[int, int] | None = None,
) -> DataFrame:
    """Rated token occurrences rebuilt from the normalised business tables.

    The business table gives city and rating, the bridge one row per token
    occurrence, and the point table the coordinates; businesses without a
    point drop out, as they would for lack of coordinates.
    """
    w = bucket_weight(rating_bucket(F.col("stars")), weights)
    rated = businesses.where(above_min_stars(F.col("stars"), min_stars)).select(
        "business_id", "city", w.alias("weight")
    ).where(F.col("weight") != 0)
    located = points.select("business_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    return (
        rated.join(located, "business_id")
        .join(bridge.select("business_id", "category"), "business_id")
        .select("business_id", "city", "latitude", "longitude", "category", "weight")
    )


def offered_scope(spark, cities: list[str], categories: list[str]) -> DataFrame:
    """Every pairing of the given cities and categories: the scope of a run.

    Both lists are arguments of the run, so their pairs are listed here and
    handed to Spark as one small table.
    """
    pairs = [(city, category) for city in dict.fromkeys(cities) for category in dict.fromkeys(categories)]
    return spark.createDataFrame(pairs, "city string, category string")


def sparse_scores(
    listings: DataFrame,
    businesses: DataFrame,
    radius_m: float = RADIUS_M,
    min_stars: float = MIN_STARS,
    weights: dict[int, int] | None = None,
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Non-zero scores of every listing for every category token, any city.

    Every token counts here, so businesses join the listings once each,
    carrying their token list, and the tokens are unfolded only for pairs
    within the radius: a business with many tokens costs one distance test
    per listing, not one per token.
    """
    w = bucket_weight(rating_bucket(F.col("stars")), weights)
    rated = (
        businesses.where(above_min_stars(F.col("stars"), min_stars))
        .select(
            "business_id",  # so that equal businesses are not dealt alike
            "city",
            F.col("latitude").alias("b_lat"),
            F.col("longitude").alias("b_lon"),
            w.cast("bigint").alias("weight"),
            split_categories(F.col("categories")).alias("tokens"),
        )
        .where((F.col("weight") != 0) & (F.size("tokens") > 0))
    )
    places = listings.select("listing_id", "city", "latitude", "longitude")
    pairs = radius_join(
        places, rated, radius_m, on=["city"], indexed_point=("b_lat", "b_lon"), distance_col=None,
        max_pairs_per_task=max_pairs_per_task,
    )
    return (
        pairs.select("listing_id", "city", "weight", F.explode("tokens").alias("category"))
        .groupBy("listing_id", "city", "category")
        .agg(F.sum("weight").cast("bigint").alias("score"))
        .where(F.col("score") > 0)
    )


def pair_within_radius(
    listings: DataFrame,
    businesses: DataFrame,
    radius_m: float = RADIUS_M,
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Every same-city (listing, business) pair at most ``radius_m`` apart."""
    probe = listings.select("listing_id", "city", "latitude", "longitude")
    indexed = businesses.select(
        "business_id", "city", F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon")
    )
    pairs = radius_join(
        probe, indexed, radius_m, on=["city"], indexed_point=("b_lat", "b_lon"), max_pairs_per_task=max_pairs_per_task
    )
    return pairs.select("listing_id", "business_id", "city", "distance_m")


def nearest_rated(
    listings: DataFrame, qualifying: DataFrame, scope: DataFrame, max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK
) -> DataFrame:
    """How far each listing of a scope city is from the nearest rated business of each category offered there.

    ``qualifying``: the businesses that count, one row per category (see
    :func:`nearscore.plans.businesses.qualifying_businesses`).  Business and distance are null where a listing has
    no usable point, or its city no such business.
    """
    pairs = scope.select("city", "category").distinct()
    rows = listings.select("listing_id", "city").join(pairs, "city")
    in_scope = listings.join(pairs.select("city").distinct(), "city", "left_semi")
    points = qualifying.select("business_id", "city", "category", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    found = nearest_join(in_scope, points, "city", ["category"], "listing_id", "business_id", max_pairs_per_task)
    return rows.join(found, ["listing_id", "category"], "left").select("listing_id", "city", "category", "business_id", "distance_m")


def score_matrix(scores: DataFrame, listings: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """Each scored listing with one score column per category, side by side.

    A column is null where the category is not offered in the listing's city.
    """
    cols = [
        F.max(F.when(F.col("category") == F.lit(c), F.col("score"))).alias(f"score_{c.lower()}")
        for c in categories
    ]
    wide = scores.groupBy("listing_id", "city").agg(*cols)
    return wide.join(listings.select("listing_id", "name"), "listing_id").select(
        "listing_id", "name", "city", *[f"score_{c.lower()}" for c in categories]
    )


def store_by_listing(store: TableStore, scores: DataFrame, listings: DataFrame) -> None:
    """Store scores and listing names so that they can be joined by listing without a shuffle."""
    store.replace_bucketed(scores.select(*schemas.LISTING_SCORES.fieldNames()), "scores", "listing_id")
    store.replace_bucketed(listings.select(*schemas.LISTING_NAMES.fieldNames()), "names", "listing_id")


def stored_matrix(store: TableStore, categories: tuple[str, ...]) -> DataFrame:
    """The :func:`score_matrix` of the tables that :func:`store_by_listing` wrote."""
    scores = store.read_bucketed("scores", schemas.LISTING_SCORES, "listing_id")
    return score_matrix(scores, store.read_bucketed("names", schemas.LISTING_NAMES, "listing_id"), categories)


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listing scores that differ between two score tables.

    One row per (listing, category) whose score is not the same in both,
    including rows present on one side only (the other score is null).  The
    city is the later one where the listing has both.
    """
    b = before.select(
        "listing_id", "category", F.col("city").alias("_city_before"), F.col("score").alias("score_before")
    )
    a = after.select(
        "listing_id", "category", F.col("city").alias("_city_after"), F.col("score").alias("score_after")
    )
    return (
        b.join(a, ["listing_id", "category"], "full")
        .where(~F.col("score_before").eqNullSafe(F.col("score_after")))
        .select(
            "listing_id",
            F.coalesce("_city_after", "_city_before").alias("city"),
            "category",
            "score_before",
            "score_after",
        )
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """Per (city, category): listings scored, listings with a non-zero score,
    and the highest and mean score.  A check that a city's scores are not
    thin before its rankings are served."""
    return scores.groupBy("city", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count_if(F.col("score") > 0).cast("bigint").alias("scored_listings"),
        F.max("score").cast("bigint").alias("max_score"),
        F.avg("score").alias("mean_score"),
    )


def write_scores(
    store: TableStore, scores: DataFrame, replace_all: bool = False, scope: DataFrame | None = None
) -> None:
    """Store scores partitioned by category and city.

    Only the (category, city) partitions present in ``scores``, and those of
    ``scope`` that got no scores, are replaced, unless ``replace_all`` asks for
    a new table.
    """
    rows = scores.select(*schemas.LISTING_SCORES.fieldNames())
    if replace_all:
        store.replace_all_partitions(rows, SCORES_TABLE, SCORE_PARTITIONS, rebalance=True)
    else:
        store.replace_partitions(rows, SCORES_TABLE, SCORE_PARTITIONS, rebalance=True, emptied=scope)


def read_scores(store: TableStore, city: str | None = None, category: str | None = None) -> DataFrame:
    where = {}
    if category is not None:
        where["category"] = category
    if city is not None:
        where["city"] = city
    return store.read(SCORES_TABLE, schemas.LISTING_SCORES, SCORE_PARTITIONS, where)


__all__ = [
    "BUCKET_WEIGHTS",
    "RADIUS_M",
    "nearest_rated",
    "pair_within_radius",
    "rated_tokens",
    "read_scores",
    "offered_scope",
    "rated_tokens_from_tables",
    "score_listings",
    "score_listings_from_tokens",
    "score_changes",
    "score_matrix",
    "scored_pairs",
    "sparse_scores",
    "store_by_listing",
    "stored_matrix",
    "write_scores",
]
