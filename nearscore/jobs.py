"""Job entry points: each takes a Spark session and the folder of raw input
tables, runs one job over the whole input and returns its result.

Jobs that store tables write them under the shared warehouse (see
:mod:`nearscore.sources.store`), in a folder of their own for that input
folder, and return the stored table read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearscore import schemas
from nearscore.operators.radius_join import MAX_PAIRS_PER_TASK
from nearscore.plans import businesses as biz
from nearscore.plans import coverage, discovery, listings, places, scoring, search
from nearscore.plans.resumable import score_resumable
from nearscore.sources import files, inputs
from nearscore.sources.store import TableStore, ensure_checkpoint_dir

PAIR_BUDGET_SETTING = "spark.nearscore.maxPairsPerTask"

# The search page's defaults for the single-request jobs.
SEARCH_CITY = "Port Alder"
SEARCH_CATEGORY = "Restaurants"
LOAD_CITY = "Vellmont"
SCORE_CITY = "Tavua Point"
SCORE_CATEGORY = "Pubs"
STORED_SEARCH = ("Vellmont", "Shopping")
# Cities that the service may offer next.
CHOSEN_CITIES = ("Brightwater", "Isfjord Landing", "Corran Falls", "Villanueva del Río")
CANDIDATE_CITIES = ("Brightwater", "Isfjord Landing")
# Places around which travellers look for a stay: name, latitude, longitude.
VISITED_PLACES = (("harbour", 47.113, -121.934), ("date line", -17.61, 179.999), ("far north", 78.221, 15.612))

# The listings table and its delivery report share one folder.
LISTINGS_STORE = "listings"


@contextmanager
def _kept(*frames: DataFrame) -> Iterator[list[DataFrame]]:
    """Keep inputs that several branches of one write read, for that write only.

    The scoring plan reads the current listings and the businesses in more
    than one branch (pairs, zero rows, hot-cell counts); keeping them avoids
    recomputing their aggregates.  They are released once the write is done,
    since the job then returns the stored table.
    """
    kept = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in frames]
    try:
        yield kept
    finally:
        for df in kept:
            df.unpersist()


def _cut(*frames: DataFrame) -> list[DataFrame]:
    """Materialise inputs that a returned plan reads in several branches.

    Jobs that return a plan rather than a stored table cannot release a
    cache afterwards, so their shared inputs are checkpointed into the
    cluster's checkpoint folder instead: computed once, and the lineage is cut.
    """
    if frames:
        ensure_checkpoint_dir(frames[0].sparkSession)
    return [df.checkpoint() for df in frames]


def _pair_budget(spark: SparkSession) -> int | None:
    """Distance tests per task before a grid cell is split (see the radius join).

    The session setting ``spark.nearscore.maxPairsPerTask`` overrides the
    default; 0 leaves hot cells whole.
    """
    value = spark.conf.get(PAIR_BUDGET_SETTING, None)
    if value is None:
        return MAX_PAIRS_PER_TASK
    return int(value) or None


def _score(spark: SparkSession, current: DataFrame, businesses: DataFrame, scope: DataFrame) -> DataFrame:
    return scoring.score_listings(current, businesses, scope, max_pairs_per_task=_pair_budget(spark))


def _store(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    ensure_checkpoint_dir(spark)
    return TableStore.for_inputs(spark, data_dir, job)


def _businesses(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return biz.distinct_businesses(inputs.business_rows(spark, data_dir), columns)


def _scoring_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _businesses(spark, data_dir, biz.SCORING_FIELDS)


# Fields of the current listings that the scoring jobs read; the ranking
# jobs add the name.
PLACE = ["city", "latitude", "longitude"]
NAMED_PLACE = PLACE + ["name"]


def _current(spark: SparkSession, data_dir: str, columns: list[str] = PLACE) -> DataFrame:
    return listings.current_listings(inputs.listing_rows(spark, data_dir), columns)


# -- businesses ---------------------------------------------------------------


def business_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the business file into four stored tables; returns the business table."""
    store = _store(spark, data_dir, "business_normalisation")
    return biz.normalise_businesses(store, inputs.business_rows(spark, data_dir))


def business_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write business records as JSON Lines and read them back with the declared schema."""
    store = _store(spark, data_dir, "business_json_roundtrip")
    path = store.path("business_jsonl")
    files.write_business_json(inputs.business_rows(spark, data_dir), path)
    return files.read_business_json(spark, path)


def category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category token occurrence of each business."""
    return biz.category_tokens(_businesses(spark, data_dir, ("categories",)))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dictionary of distinct category tokens with dense ids."""
    store = _store(spark, data_dir, "category_dictionary")
    tokens = biz.category_tokens(_businesses(spark, data_dir, ("categories",)))
    store.replace(biz.category_dictionary(tokens), biz.DICTIONARY_TABLE)
    return store.read(biz.DICTIONARY_TABLE, schemas.CATEGORY_DICTIONARY)


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct category tokens over all business rows."""
    tokens = biz.category_tokens(inputs.business_rows(spark, data_dir))
    return tokens.agg(F.count_distinct("category").cast("bigint").alias("n_categories"))


def category_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass HyperLogLog estimate of the number of distinct category tokens.

    A relative standard deviation of 1% keeps the estimate within 5% of the
    exact count with overwhelming probability, in a few kilobytes per task.
    """
    tokens = biz.category_tokens(inputs.business_rows(spark, data_dir))
    return tokens.agg(
        F.approx_count_distinct("category", 0.01).cast("double").alias("n_categories_estimate")
    )


def category_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored business-to-category bridge, through a dictionary of the same run."""
    store = _store(spark, data_dir, "category_bridge")
    tokens = biz.category_tokens(_businesses(spark, data_dir, ("categories",)))
    store.replace(biz.category_dictionary(tokens), biz.DICTIONARY_TABLE)
    dictionary = store.read(biz.DICTIONARY_TABLE, schemas.CATEGORY_DICTIONARY)
    store.replace(biz.category_bridge(tokens, dictionary), biz.BRIDGE_TABLE)
    return store.read(biz.BRIDGE_TABLE, schemas.CATEGORY_BRIDGE)


def business_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored point table of located businesses with well-known text."""
    store = _store(spark, data_dir, "business_points")
    store.replace(biz.business_points(_businesses(spark, data_dir)), biz.POINTS_TABLE)
    return store.read(biz.POINTS_TABLE, schemas.BUSINESS_POINTS)


def rating_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-star bucket and score weight of every business."""
    return biz.rating_weights(_businesses(spark, data_dir))


def qualifying_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located businesses rated above 3 in an offered city and category."""
    return biz.qualifying_businesses(_businesses(spark, data_dir), inputs.search_scope(spark, data_dir))


# -- city discovery -----------------------------------------------------------


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor of every saved catalogue page with its href."""
    return discovery.page_links(inputs.catalog_pages(spark, data_dir))


def listing_file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue links to full listing files, with their city slug."""
    return discovery.listing_file_links(page_links(spark, data_dir))


def catalog_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city slugs with full listing files in the catalogue."""
    return discovery.catalog_cities(listing_file_links(spark, data_dir))


def business_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased city names of the business file."""
    return discovery.business_cities(inputs.business_rows(spark, data_dir))


def shared_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue slugs that the business file also names."""
    return discovery.shared_cities(catalog_cities(spark, data_dir), business_cities(spark, data_dir))


def shared_cities_by_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing cities spelled exactly the same by businesses, with counts."""
    return discovery.shared_cities_by_data(
        inputs.listing_rows(spark, data_dir), inputs.business_rows(spark, data_dir)
    )


# -- listings -----------------------------------------------------------------


def listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listing lines, typed, into the listings table partitioned by city."""
    store = _store(spark, data_dir, LISTINGS_STORE)
    typed = listings.typed_listings(inputs.listing_rows(spark, data_dir))
    return listings.replace_listings(store, typed)


def city_listing_load(spark: SparkSession, data_dir: str, city: str = LOAD_CITY) -> DataFrame:
    """Load one city's listing lines into that city's part of the listings table."""
    store = _store(spark, data_dir, "city_listing_load")
    listings.write_listings(store, listings.city_listings(inputs.listing_rows(spark, data_dir), city), city=city)
    return listings.read_listings(store, city)


def listing_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing fields as CSV with a header and read them back as text."""
    store = _store(spark, data_dir, "listing_csv_roundtrip")
    path = store.path("listing_csv")
    rows = inputs.listing_rows(spark, data_dir).select(*schemas.LISTING_FILE_FIELDS)
    files.write_listing_csv(rows, path)
    return files.read_listing_csv(spark, path)


def listing_coordinate_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct coordinate text reads as a number."""
    return listings.coordinate_casts(inputs.listing_rows(spark, data_dir))


def listing_integer_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct price or review-count text reads as an integer."""
    return listings.integer_casts(inputs.listing_rows(spark, data_dir))


def listing_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file checks of the listing deliveries, stored next to the listings."""
    store = _store(spark, data_dir, LISTINGS_STORE)
    store.replace(listings.file_report(inputs.listing_rows(spark, data_dir)), listings.REPORT_TABLE)
    return store.read(listings.REPORT_TABLE, schemas.FILE_REPORT)


def listing_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all listing files not yet merged into the current-listings table.

    Snapshots before the latest month go first, so the latest refresh updates a table that
    holds them instead of making it.
    """
    store = _store(spark, data_dir, "listing_snapshot_merge")
    rows = inputs.listing_rows(spark, data_dir)
    for month in listings.latest_snapshot_months(rows, 1):
        listings.merge_current_listings(store, rows.where(F.col("src_date") < F.lit(month).cast("date")))
    current = listings.merge_current_listings(store, rows)
    return current.select(*[c for c in schemas.CURRENT_LISTINGS.fieldNames() if c != "loaded_at"])


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each listing looked like from when to when, stored by city."""
    store = _store(spark, data_dir, "listing_history")
    history = listings.listing_history(inputs.listing_rows(spark, data_dir))
    store.replace_all_partitions(history, listings.HISTORY_TABLE, ["city"], rebalance=True)
    return store.read(listings.HISTORY_TABLE, schemas.LISTING_HISTORY, ["city"])


# -- scoring ------------------------------------------------------------------


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-city listing-business pairs within 500 m, with their distance."""
    current, businesses = _cut(_current(spark, data_dir), _scoring_businesses(spark, data_dir))
    return scoring.pair_within_radius(current, businesses, max_pairs_per_task=_pair_budget(spark))


def listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current listing of the offered cities for the offered categories."""
    store = _store(spark, data_dir, "listing_scores")
    with _kept(_current(spark, data_dir), _scoring_businesses(spark, data_dir)) as (current, businesses):
        scores = _score(spark, current, businesses, inputs.search_scope(spark, data_dir))
        scoring.write_scores(store, scores, replace_all=True)
    return scoring.read_scores(store)


def nearest_rated_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every offered listing is from the nearest well-rated business of each category, however far away."""
    scope = inputs.search_scope(spark, data_dir)
    current, businesses = _cut(_current(spark, data_dir), _scoring_businesses(spark, data_dir))
    qualifying = biz.qualifying_businesses(businesses, scope)
    return scoring.nearest_rated(current, qualifying, scope, max_pairs_per_task=_pair_budget(spark))


def category_scores_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero scores of every current listing for every category token."""
    current, businesses = _cut(_current(spark, data_dir), _scoring_businesses(spark, data_dir))
    return scoring.sparse_scores(current, businesses, max_pairs_per_task=_pair_budget(spark))


def city_category_scores(
    spark: SparkSession, data_dir: str, city: str = SCORE_CITY, category: str = SCORE_CATEGORY
) -> DataFrame:
    """Score one city's current listings for one category into the score table."""
    store = _store(spark, data_dir, "city_category_scores")
    pair = spark.createDataFrame([(city, category)], schemas.SEARCH_SCOPE)
    with _kept(_current(spark, data_dir), _scoring_businesses(spark, data_dir)) as (current, businesses):
        scoring.write_scores(store, _score(spark, current, businesses, pair), scope=pair)
    return scoring.read_scores(store, city=city, category=category)


def listing_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current listing of the offered cities with its five scores side by side."""
    current, businesses = _cut(_current(spark, data_dir, NAMED_PLACE), _scoring_businesses(spark, data_dir))
    scores = _score(spark, current, businesses, inputs.search_scope(spark, data_dir))
    return scoring.score_matrix(scores, current, biz.OFFERED_CATEGORIES)


def stored_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five scores side by side, from score and listing tables stored by listing.

    Both tables are bucketed by the listing's id, so whoever reads them joins and groups by
    listing without a shuffle, however large they are.
    """
    store = _store(spark, data_dir, "stored_score_matrix")
    with _kept(_current(spark, data_dir, NAMED_PLACE), _scoring_businesses(spark, data_dir)) as (current, businesses):
        scores = _score(spark, current, businesses, inputs.search_scope(spark, data_dir))
        scoring.store_by_listing(store, scores, current)
    return scoring.stored_matrix(store, biz.OFFERED_CATEGORIES)


def city_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offered city and category: listings, listings with a non-zero score, max and mean score."""
    current, businesses = _cut(_current(spark, data_dir), _scoring_businesses(spark, data_dir))
    return scoring.score_summary(_score(spark, current, businesses, inputs.search_scope(spark, data_dir)))


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score changes of the offered cities and categories between the two
    latest snapshot months: what a monthly refresh moved in the rankings.

    The earlier side scores the listings as they stood before the latest
    month's snapshots, the later side all listings; the business file is
    the same for both.
    """
    rows = inputs.listing_rows(spark, data_dir)
    months = listings.latest_snapshot_months(rows, 2)
    current, businesses = _cut(listings.current_listings(rows, PLACE), _scoring_businesses(spark, data_dir))
    scope = inputs.search_scope(spark, data_dir)
    after = _score(spark, current, businesses, scope)
    if len(months) < 2:
        before = spark.createDataFrame([], schemas.LISTING_SCORES)
    else:
        (earlier,) = _cut(listings.listings_as_of(rows, months[0], PLACE))
        before = _score(spark, earlier, businesses, scope)
    return scoring.score_changes(before, after)


def score_partition_replace(
    spark: SparkSession, data_dir: str, city: str = SEARCH_CITY, category: str = SEARCH_CATEGORY
) -> DataFrame:
    """Rescore one city and category over the stored score table; returns the whole table.

    Pairs that the table lacks, or holds for other inputs, are scored first, so that all its
    parts agree.
    """
    store = _store(spark, data_dir, "score_partition_replace")
    scope = inputs.search_scope(spark, data_dir)
    pair = scope.where((F.col("city") == F.lit(city)) & (F.col("category") == F.lit(category)))
    with _kept(_current(spark, data_dir), _scoring_businesses(spark, data_dir)) as (current, businesses):
        score_resumable(store, current, businesses, scope, max_pairs_per_task=_pair_budget(spark))
        scoring.write_scores(store, _score(spark, current, businesses, pair), scope=pair)
    return scoring.read_scores(store).join(scope, ["city", "category"], "left_semi").select(*schemas.LISTING_SCORES.fieldNames())


def chosen_city_scores(
    spark: SparkSession,
    data_dir: str,
    cities: tuple[str, ...] = CHOSEN_CITIES,
    categories: tuple[str, ...] = biz.OFFERED_CATEGORIES,
) -> DataFrame:
    """Score the listings of some cities for some categories from the normalised business tables.

    Shows what the rankings of a city would rest on before the service offers it.
    """
    store = _store(spark, data_dir, "chosen_city_scores")
    table = biz.normalise_businesses(store, inputs.business_rows(spark, data_dir))
    tokens = scoring.rated_tokens_from_tables(
        table,
        store.read(biz.BRIDGE_TABLE, schemas.CATEGORY_BRIDGE),
        store.read(biz.POINTS_TABLE, schemas.BUSINESS_POINTS),
    )
    scope = scoring.offered_scope(spark, list(cities), list(categories))
    chosen = _current(spark, data_dir).where(F.col("city").isin(*cities))
    with _kept(chosen, tokens) as (current, rated):
        scores = scoring.score_listings_from_tokens(current, rated, scope, max_pairs_per_task=_pair_budget(spark))
        scoring.write_scores(store, scores, scope=scope)
    return scoring.read_scores(store).join(scope, ["city", "category"], "left_semi").select(*schemas.LISTING_SCORES.fieldNames())


def listing_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of nightly prices per offered city and room type, for the search page's filter."""
    current = _current(spark, data_dir, ["city", "price", "room_type"])
    return coverage.price_summary(current, inputs.search_scope(spark, data_dir))


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offered city: listings, qualifying businesses, and the share of listings that score."""
    current, businesses = _cut(_current(spark, data_dir), _scoring_businesses(spark, data_dir))
    scope = inputs.search_scope(spark, data_dir)
    qualifying = biz.qualifying_businesses(businesses, scope)
    return coverage.city_coverage(
        current, qualifying, _score(spark, current, businesses, scope), scope, biz.OFFERED_CATEGORIES
    )


def city_spelling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that scoring misses because their city is spelt a little differently."""
    return coverage.city_spelling_gaps(inputs.listing_rows(spark, data_dir), _scoring_businesses(spark, data_dir))


def city_typing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that scoring misses because their city has a typing error, with the city probably meant."""
    return coverage.city_typing_errors(inputs.listing_rows(spark, data_dir), inputs.business_rows(spark, data_dir))


def city_set_categories(
    spark: SparkSession, data_dir: str, candidates: tuple[str, ...] = CANDIDATE_CITIES, largest: str = SEARCH_CITY
) -> DataFrame:
    """How many different categories some sets of cities have, from one stored summary a city."""
    store = _store(spark, data_dir, "city_set_categories")
    coverage.write_category_sketches(store, inputs.business_rows(spark, data_dir))
    offered = inputs.search_scope(spark, data_dir).select(F.lit("offered").alias("city_set"), "city")
    named = spark.createDataFrame([*(("candidates", c) for c in candidates), ("largest", largest)], "city_set string, city string")
    sets = offered.union(named)
    both = sets.where("city_set <> 'largest'").select(F.lit("both").alias("city_set"), "city")
    return coverage.categories_of(store, sets.union(both))


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings of each offered city and category that no other beats on both price and score."""
    current, businesses = _cut(_current(spark, data_dir, [*NAMED_PLACE, "price"]), _scoring_businesses(spark, data_dir))
    return coverage.best_values(_score(spark, current, businesses, inputs.search_scope(spark, data_dir)), current)


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """What travellers search for and the service does not offer, with the listings that could serve them."""
    current, businesses = _cut(_current(spark, data_dir), _scoring_businesses(spark, data_dir))
    requests, scope = inputs.search_requests(spark, data_dir), inputs.search_scope(spark, data_dir)
    return coverage.unmet_demand(requests, scope, current, businesses, _pair_budget(spark))


def discovered_city_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the catalogue to search results: the cities both sources cover, scored and ranked for every category."""
    store = _store(spark, data_dir, "discovered_city_rankings")
    shared = shared_cities(spark, data_dir).select(F.col("city").alias("_shared"))
    cities = inputs.listing_rows(spark, data_dir).select(F.col("src_city").alias("city")).distinct()
    store.replace(cities.join(shared, F.lower("city") == F.col("_shared"), "left_semi"), "discovered_cities")
    found = store.read("discovered_cities", StructType([schemas.SEARCH_SCOPE["city"]]))
    scope = found.select("city", F.explode(F.array(*map(F.lit, biz.OFFERED_CATEGORIES))).alias("category"))
    with _kept(_current(spark, data_dir, NAMED_PLACE), _scoring_businesses(spark, data_dir)) as (current, businesses):
        scoring.write_scores(store, _score(spark, current, businesses, scope), replace_all=True)
        search.write_ranked(store, search.top_listings_all(scoring.read_scores(store), current))
    return search.read_ranked(store)


# -- search -------------------------------------------------------------------


def place_search(spark: SparkSession, data_dir: str, near: tuple[tuple[str, float, float], ...] = VISITED_PLACES) -> DataFrame:
    """The listings within 500 metres of places that a traveller will visit, from listings stored by place."""
    store = _store(spark, data_dir, "place_search")
    places.write_by_place(store, _current(spark, data_dir, schemas.CURRENT_LISTINGS.fieldNames()[1:]))
    return places.search_places(store, near)


def stored_score_search(
    spark: SparkSession, data_dir: str, city: str = STORED_SEARCH[0], category: str = STORED_SEARCH[1]
) -> DataFrame:
    """Answer one search from the tables that ``listing_scores`` and ``listing_snapshot_merge`` stored.

    Reads the files of the requested city and category only.
    """
    search.check_category(category)
    scores = scoring.read_scores(_store(spark, data_dir, "listing_scores"), city=city, category=category)
    named = listings.read_current(_store(spark, data_dir, "listing_snapshot_merge"), city)
    return search.top_listings(scores, named, city, category)


def top_listings(
    spark: SparkSession, data_dir: str, city: str = SEARCH_CITY, category: str = SEARCH_CATEGORY
) -> DataFrame:
    """The five best listings for one city and category, as the search page shows them."""
    search.check_category(category)
    current, businesses = _cut(_current(spark, data_dir, NAMED_PLACE), _scoring_businesses(spark, data_dir))
    scope = inputs.search_scope(spark, data_dir)
    pair = scope.where((F.col("city") == F.lit(city)) & (F.col("category") == F.lit(category)))
    scores = _score(spark, current, businesses, pair)
    return search.top_listings(scores, current, city, category)


def stored_rankings(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Precompute the rankings of every offered pair into ``store``; returns the stored table."""
    with _kept(_current(spark, data_dir, NAMED_PLACE), _scoring_businesses(spark, data_dir)) as (current, businesses):
        scores = _score(spark, current, businesses, inputs.search_scope(spark, data_dir))
        search.write_ranked(store, search.top_listings_all(scores, current))
    return search.read_ranked(store)


def top_listings_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored top five listings of every offered city and category."""
    return stored_rankings(spark, data_dir, _store(spark, data_dir, "top_listings_all"))


def top_listing_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rated businesses behind the score of every top-five listing, for travellers to see."""
    ranked = stored_rankings(spark, data_dir, _store(spark, data_dir, "top_listing_businesses"))
    businesses = _businesses(spark, data_dir, (*biz.SCORING_FIELDS, "name", "address"))
    current, businesses = _cut(_current(spark, data_dir), businesses)
    scope = inputs.search_scope(spark, data_dir)
    return search.ranking_businesses(ranked, current, businesses, scope, max_pairs_per_task=_pair_budget(spark))


def search_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged search request from the precomputed rankings."""
    ranked = stored_rankings(spark, data_dir, _store(spark, data_dir, "search_request_answers"))
    requests = search.distinct_requests(inputs.search_requests(spark, data_dir))
    return search.answer_requests(requests, ranked)
