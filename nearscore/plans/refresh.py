"""From delivered files to every table that the search reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearscore import schemas
from nearscore.operators.radius_join import MAX_PAIRS_PER_TASK
from nearscore.plans import businesses as biz
from nearscore.plans import listings, scoring, search
from nearscore.sources import files
from nearscore.sources.store import TableStore


def refresh_from_files(
    store: TableStore,
    manifest: DataFrame,
    business_path: str,
    scope: DataFrame,
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Load listing CSV files and a business JSON Lines file, and score and rank what is current.

    ``manifest`` has ``path, src_city, src_date, loaded_at`` for each listing file.  Writes the
    typed listings (one partition per delivered file), the current listings, the four business
    tables, the scores and the rankings.  Files may come in one run or in several, in any order
    and repeatedly: the tables end up the same.  Returns the scored listings with their details.
    """
    lines, _ = listings.load_deliveries(store, manifest)
    current = listings.merge_current_listings(store, lines)

    table = biz.normalise_businesses(store, files.read_business_json(store.spark, business_path))
    tokens = scoring.rated_tokens_from_tables(
        table,
        store.read(biz.BRIDGE_TABLE, schemas.CATEGORY_BRIDGE),
        store.read(biz.POINTS_TABLE, schemas.BUSINESS_POINTS),
    )
    found = scoring.score_listings_from_tokens(current, tokens, scope, max_pairs_per_task=max_pairs_per_task)
    scoring.write_scores(store, found, replace_all=True)
    scores = scoring.read_scores(store)
    search.write_ranked(store, search.top_listings_all(scores, current))
    details = ["name", "latitude", "longitude", "price", "number_of_reviews", "src_date"]
    return scores.join(current.select("listing_id", *details), "listing_id").select(
        "listing_id", "city", "category", "score", *details
    )
