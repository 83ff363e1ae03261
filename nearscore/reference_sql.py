"""DuckDB SQL stating the expected rows of each job that SQL can describe.

Each query reads the raw input tables as views named after them.  Jobs
whose result SQL cannot state exactly (an estimate, HTML parsing) have no
entry; their tests check them against brute-force Python instead.
"""

from __future__ import annotations

from nearscore.plans import businesses_sql as b
from nearscore.plans import coverage_sql as c
from nearscore.plans import listings_sql as l
from nearscore.plans import scoring_sql as s


def reference_sql() -> dict[str, str]:
    return {
        "business_normalisation": b.BUSINESS_NORMALISATION_SQL,
        "business_json_roundtrip": b.BUSINESS_JSON_ROUNDTRIP_SQL,
        "category_tokens": b.CATEGORY_TOKENS_SQL,
        "category_dictionary": b.CATEGORY_DICTIONARY_SQL,
        "category_count": b.CATEGORY_COUNT_SQL,
        "category_bridge": b.CATEGORY_BRIDGE_SQL,
        "business_points": b.BUSINESS_POINTS_SQL,
        "rating_weights": b.RATING_WEIGHTS_SQL,
        "qualifying_businesses": b.QUALIFYING_BUSINESSES_SQL,
        "business_cities": b.BUSINESS_CITIES_SQL,
        "shared_cities_by_data": l.SHARED_CITIES_BY_DATA_SQL,
        "listing_ingest": l.LISTING_INGEST_SQL,
        "listing_ingest_resume": l.LISTING_INGEST_SQL,
        "city_listing_load": l.CITY_LISTING_LOAD_SQL,
        "listing_csv_roundtrip": l.LISTING_CSV_ROUNDTRIP_SQL,
        "listing_coordinate_cast": l.LISTING_COORDINATE_CAST_SQL,
        "listing_integer_cast": l.LISTING_INTEGER_CAST_SQL,
        "listing_validation_report": l.LISTING_VALIDATION_REPORT_SQL,
        "listing_snapshot_merge": l.LISTING_SNAPSHOT_MERGE_SQL,
        "listing_stream_merge": l.LISTING_SNAPSHOT_MERGE_SQL,
        "radius_pairs": s.RADIUS_PAIRS_SQL,
        "listing_scores": s.LISTING_SCORES_SQL,
        "listing_scores_resume": s.LISTING_SCORES_SQL,
        "score_partition_replace": s.LISTING_SCORES_SQL,
        "category_scores_sparse": s.CATEGORY_SCORES_SPARSE_SQL,
        "city_category_scores": s.CITY_CATEGORY_SCORES_SQL,
        "listing_score_matrix": s.LISTING_SCORE_MATRIX_SQL,
        "stored_score_matrix": s.LISTING_SCORE_MATRIX_SQL,
        "top_listings": s.TOP_LISTINGS_SQL,
        "top_listings_all": s.TOP_LISTINGS_ALL_SQL,
        "top_listing_businesses": s.TOP_LISTING_BUSINESSES_SQL,
        "search_request_answers": s.SEARCH_REQUEST_ANSWERS_SQL,
        "search_request_stream": s.SEARCH_REQUEST_ANSWERS_SQL,
        "city_score_summary": s.CITY_SCORE_SUMMARY_SQL,
        "score_changes": s.SCORE_CHANGES_SQL,
        "city_coverage": c.CITY_COVERAGE_SQL,
    }
