"""DuckDB SQL that states what the scoring and search jobs return, as a
check of them.

Deliberately brute force: every same-city pair is measured, with no grid.
Distances use the same Earth-centred Cartesian chord, bent onto the mean
sphere, as the Spark plan; an independent geodesic check lives in the tests.
"""

from __future__ import annotations

from nearscore.plans.businesses_sql import DISTINCT_BUSINESSES, LOCATED, WEIGHT
from nearscore.plans.listings_sql import CURRENT_LISTINGS, TYPED_LISTINGS

OFFERED = "('Restaurants', 'Shopping', 'Pubs', 'Chinese', 'Italian')"


def _ecef(prefix: str) -> str:
    return f"""n * cos(p) * cos(l) AS {prefix}_x, n * cos(p) * sin(l) AS {prefix}_y,
    n * (1 - 6.6943799901413165e-3) * sin(p) AS {prefix}_z"""


POINTS = f"""listing_points AS (
  SELECT listing_id, city, {_ecef('l')}
  FROM (SELECT *, radians(latitude) AS p, radians(longitude) AS l,
          6378137e0 / sqrt(1 - 6.6943799901413165e-3 * pow(sin(radians(latitude)), 2)) AS n
        FROM current_listings WHERE {LOCATED}) t
), business_points AS (
  SELECT business_id, city, stars, categories, {_ecef('b')}
  FROM (SELECT *, radians(latitude) AS p, radians(longitude) AS l,
          6378137e0 / sqrt(1 - 6.6943799901413165e-3 * pow(sin(radians(latitude)), 2)) AS n
        FROM businesses WHERE {LOCATED}) t
), near AS (
  SELECT l.listing_id, b.business_id, l.city, b.stars, b.categories,
    2 * 6371008.8 * asin(least(1e0, sqrt((l_x - b_x) * (l_x - b_x) + (l_y - b_y) * (l_y - b_y) + (l_z - b_z) * (l_z - b_z))
                                       / (2 * 6371008.8))) AS distance_m
  FROM listing_points l JOIN business_points b ON l.city = b.city
)"""

BASE = f"WITH {TYPED_LISTINGS}, {CURRENT_LISTINGS}, {DISTINCT_BUSINESSES}, {POINTS}"

SUMS = f"""sums AS (
  SELECT listing_id, category, sum({WEIGHT}) AS score
  FROM (SELECT listing_id, stars, unnest(string_split(categories, ', ')) AS category
        FROM near WHERE distance_m <= 500 AND stars > 3 AND NOT isnan(stars) AND categories IS NOT NULL) t
  GROUP BY listing_id, category
)"""

SCOPE_SCORES = f"""scores AS (
  SELECT c.listing_id, c.city, s.category, CAST(coalesce(x.score, 0) AS BIGINT) AS score
  FROM current_listings c
  JOIN (SELECT DISTINCT city, category FROM search_scope) s ON c.city = s.city
  LEFT JOIN sums x ON x.listing_id = c.listing_id AND x.category = s.category
)"""

RANKED = """ranked AS (
  SELECT city, category, CAST(rank AS INTEGER) AS rank, listing_id, name, score FROM (
    SELECT s.city, s.category, s.listing_id, c.name, s.score,
      row_number() OVER (PARTITION BY s.city, s.category ORDER BY s.score DESC, s.listing_id) AS rank
    FROM scores s JOIN current_listings c ON c.listing_id = s.listing_id) t
  WHERE rank <= 5
)"""

RADIUS_PAIRS_SQL = f"""{BASE}
SELECT listing_id, business_id, city, distance_m FROM near WHERE distance_m <= 500"""

LISTING_SCORES_SQL = f"""{BASE}, {SUMS}, {SCOPE_SCORES}
SELECT listing_id, city, category, score FROM scores"""

CATEGORY_SCORES_SPARSE_SQL = f"""{BASE}, {SUMS}
SELECT s.listing_id, c.city, s.category, CAST(s.score AS BIGINT) AS score
FROM sums s JOIN current_listings c ON c.listing_id = s.listing_id
WHERE s.score > 0"""

CITY_CATEGORY_SCORES_SQL = f"""{BASE}, {SUMS}
SELECT c.listing_id, c.city, 'Pubs' AS category, CAST(coalesce(x.score, 0) AS BIGINT) AS score
FROM current_listings c LEFT JOIN sums x ON x.listing_id = c.listing_id AND x.category = 'Pubs'
WHERE c.city = 'Tavua Point'"""

LISTING_SCORE_MATRIX_SQL = f"""{BASE}, {SUMS}, {SCOPE_SCORES}
SELECT c.listing_id, c.name, c.city,
  max(CASE WHEN s.category = 'Restaurants' THEN s.score END) AS score_restaurants,
  max(CASE WHEN s.category = 'Shopping' THEN s.score END) AS score_shopping,
  max(CASE WHEN s.category = 'Pubs' THEN s.score END) AS score_pubs,
  max(CASE WHEN s.category = 'Chinese' THEN s.score END) AS score_chinese,
  max(CASE WHEN s.category = 'Italian' THEN s.score END) AS score_italian
FROM current_listings c JOIN scores s ON s.listing_id = c.listing_id
GROUP BY c.listing_id, c.name, c.city"""

TOP_LISTINGS_ALL_SQL = f"""{BASE}, {SUMS}, {SCOPE_SCORES}, {RANKED}
SELECT city, category, rank, listing_id, name, score FROM ranked"""

TOP_LISTING_BUSINESSES_SQL = f"""{BASE}, {SUMS}, {SCOPE_SCORES}, {RANKED}, behind AS (
  SELECT listing_id, business_id, category, distance_m, CAST(sum({WEIGHT}) AS BIGINT) AS points
  FROM (SELECT *, unnest(string_split(categories, ', ')) AS category
        FROM near WHERE distance_m <= 500 AND stars > 3 AND NOT isnan(stars) AND categories IS NOT NULL) t
  GROUP BY ALL
)
SELECT r.city, r.category, r.rank, r.listing_id, n.business_id, b.name AS business_name, b.address, b.stars,
  n.distance_m, n.points
FROM ranked r JOIN behind n ON n.listing_id = r.listing_id AND n.category = r.category
JOIN businesses b ON b.business_id = n.business_id WHERE n.points > 0"""

TOP_LISTINGS_SQL = f"""{BASE}, {SUMS}, {SCOPE_SCORES}, {RANKED}
SELECT rank, listing_id, name, city, category, score FROM ranked
WHERE city = 'Port Alder' AND category = 'Restaurants'"""

SEARCH_REQUEST_ANSWERS_SQL = f"""{BASE}, {SUMS}, {SCOPE_SCORES}, {RANKED},
requests AS (SELECT DISTINCT ON (request_id) * FROM search_requests ORDER BY request_id)
SELECT r.request_id, r.requested_at, r.city, r.category,
  CASE WHEN r.category IS NULL OR r.category NOT IN {OFFERED} THEN 'unknown_category'
       WHEN k.rank IS NULL THEN 'no_results' ELSE 'ok' END AS status,
  k.rank, k.listing_id, k.name, k.score
FROM requests r
LEFT JOIN ranked k ON r.category IN {OFFERED} AND k.city = r.city AND k.category = r.category"""

CITY_SCORE_SUMMARY_SQL = f"""{BASE}, {SUMS}, {SCOPE_SCORES}
SELECT city, category, CAST(count(*) AS BIGINT) AS listings,
  CAST(count(*) FILTER (WHERE score > 0) AS BIGINT) AS scored_listings,
  CAST(max(score) AS BIGINT) AS max_score, avg(score) AS mean_score
FROM scores GROUP BY city, category"""


def _scored(current: str, tag: str) -> str:
    """Brute-force score CTEs over the listing CTE ``current``, names ending in ``tag``."""
    return f"""points_{tag} AS (
  SELECT listing_id, city, {_ecef('l')}
  FROM (SELECT *, radians(latitude) AS p, radians(longitude) AS l,
          6378137e0 / sqrt(1 - 6.6943799901413165e-3 * pow(sin(radians(latitude)), 2)) AS n
        FROM {current} WHERE {LOCATED}) t
), near_{tag} AS (
  SELECT l.listing_id, b.stars, b.categories,
    2 * 6371008.8 * asin(least(1e0, sqrt((l_x - b_x) * (l_x - b_x) + (l_y - b_y) * (l_y - b_y) + (l_z - b_z) * (l_z - b_z))
                                       / (2 * 6371008.8))) AS distance_m
  FROM points_{tag} l JOIN business_points b ON l.city = b.city
), sums_{tag} AS (
  SELECT listing_id, category, sum({WEIGHT}) AS score
  FROM (SELECT listing_id, stars, unnest(string_split(categories, ', ')) AS category
        FROM near_{tag} WHERE distance_m <= 500 AND stars > 3 AND NOT isnan(stars) AND categories IS NOT NULL) t
  GROUP BY listing_id, category
), scores_{tag} AS (
  SELECT c.listing_id, c.city, s.category, CAST(coalesce(x.score, 0) AS BIGINT) AS score
  FROM {current} c
  JOIN (SELECT DISTINCT city, category FROM search_scope) s ON c.city = s.city
  LEFT JOIN sums_{tag} x ON x.listing_id = c.listing_id AND x.category = s.category
)"""


SCORE_CHANGES_SQL = f"""{BASE},
latest_month AS (
  SELECT max(date_trunc('month', src_date)) AS m FROM listing_rows
), earlier_listings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY src_date DESC, loaded_at DESC) AS rn
    FROM typed_listings WHERE src_date < (SELECT m FROM latest_month)) t
  WHERE rn = 1
), {_scored('earlier_listings', 'before')}, {_scored('current_listings', 'after')}
SELECT coalesce(a.listing_id, b.listing_id) AS listing_id, coalesce(a.city, b.city) AS city,
  coalesce(a.category, b.category) AS category, b.score AS score_before, a.score AS score_after
FROM scores_before b FULL JOIN scores_after a ON a.listing_id = b.listing_id AND a.category = b.category
WHERE b.score IS DISTINCT FROM a.score"""
