"""DuckDB SQL that states what the coverage jobs return, as a check of them."""

from __future__ import annotations

from nearscore.plans.businesses_sql import LOCATED
from nearscore.plans.scoring_sql import BASE, SCOPE_SCORES, SUMS


_COUNTS = ", ".join(
    f"max(n) FILTER (category = '{c}') AS businesses_{c.lower()}" for c in ("Restaurants", "Shopping", "Pubs", "Chinese", "Italian")
)

CITY_COVERAGE_SQL = f"""{BASE}, {SUMS}, {SCOPE_SCORES}, rated AS (
  SELECT DISTINCT business_id, city, unnest(string_split(categories, ', ')) AS category
  FROM businesses WHERE {LOCATED} AND stars > 3 AND NOT isnan(stars) AND categories IS NOT NULL
), offered AS (
  SELECT s.city, s.category, count(r.business_id) AS n
  FROM (SELECT DISTINCT city, category FROM search_scope) s
  LEFT JOIN rated r ON r.city = s.city AND r.category = s.category GROUP BY ALL
), counts AS (SELECT city, {_COUNTS} FROM offered GROUP BY city
), places AS (
  SELECT city, count(*) AS listings, count(*) FILTER ({LOCATED}) AS located_listings FROM current_listings GROUP BY city
), scored AS (SELECT city, count(DISTINCT listing_id) AS scored FROM scores WHERE score > 0 GROUP BY city)
SELECT o.city, coalesce(listings, 0) AS listings, coalesce(located_listings, 0) AS located_listings,
  o.* EXCLUDE (city), CASE WHEN listings > 0 THEN coalesce(scored, 0) / CAST(listings AS DOUBLE) END AS scored_share
FROM counts o LEFT JOIN places USING (city) LEFT JOIN scored USING (city)
"""
