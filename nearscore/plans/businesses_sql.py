"""DuckDB SQL that states what the business jobs return, as a check of them."""

from __future__ import annotations

DISTINCT_BUSINESSES = """businesses AS (
  SELECT DISTINCT ON (business_id) * FROM business_rows ORDER BY business_id
)"""

TOKENS = """tokens AS (
  SELECT business_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS category
  FROM (SELECT business_id, string_split(categories, ', ') AS parts FROM businesses WHERE categories IS NOT NULL) b
)"""

DICTIONARY = """dictionary AS (
  SELECT CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS id, name
  FROM (SELECT DISTINCT category AS name FROM tokens) t
)"""

LOCATED = (
    "latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) "
    "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

BUCKET = "CASE WHEN stars IS NULL OR isnan(stars) THEN NULL ELSE CAST(trunc(stars * 2) AS INTEGER) END"
WEIGHT = f"CASE {BUCKET} WHEN 10 THEN 1000 WHEN 9 THEN 100 WHEN 8 THEN 10 WHEN 7 THEN 1 ELSE 0 END"

BUSINESS_NORMALISATION_SQL = f"""WITH {DISTINCT_BUSINESSES}
SELECT business_id, name, latitude, longitude, stars, review_count, address, city, state FROM businesses"""

BUSINESS_JSON_ROUNDTRIP_SQL = "SELECT * FROM business_rows"

CATEGORY_TOKENS_SQL = f"""WITH {DISTINCT_BUSINESSES}, {TOKENS}
SELECT business_id, position, category FROM tokens"""

CATEGORY_DICTIONARY_SQL = f"""WITH {DISTINCT_BUSINESSES}, {TOKENS}, {DICTIONARY}
SELECT id, name FROM dictionary"""

CATEGORY_COUNT_SQL = """SELECT CAST(count(DISTINCT category) AS BIGINT) AS n_categories
FROM (SELECT unnest(string_split(categories, ', ')) AS category FROM business_rows WHERE categories IS NOT NULL) t"""

CATEGORY_BRIDGE_SQL = f"""WITH {DISTINCT_BUSINESSES}, {TOKENS}, {DICTIONARY}
SELECT t.business_id, t.category, d.id AS category_id FROM tokens t JOIN dictionary d ON d.name = t.category"""

BUSINESS_POINTS_SQL = f"""WITH {DISTINCT_BUSINESSES}
SELECT business_id, longitude AS lon, latitude AS lat,
  'POINT(' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS wkt
FROM businesses WHERE {LOCATED}"""

RATING_WEIGHTS_SQL = f"""WITH {DISTINCT_BUSINESSES}
SELECT business_id, stars, {BUCKET} AS bucket, {WEIGHT} AS weight FROM businesses"""

QUALIFYING_BUSINESSES_SQL = f"""WITH {DISTINCT_BUSINESSES}
SELECT b.business_id, b.city, b.category, b.stars, b.weight, b.lon, b.lat
FROM (SELECT business_id, city, stars, {WEIGHT} AS weight, longitude AS lon, latitude AS lat,
             unnest(string_split(categories, ', ')) AS category
      FROM businesses WHERE {LOCATED} AND stars > 3 AND NOT isnan(stars) AND categories IS NOT NULL) b
WHERE EXISTS (SELECT 1 FROM search_scope s WHERE s.city = b.city AND s.category = b.category)"""

BUSINESS_CITIES_SQL = "SELECT DISTINCT lower(city) AS city FROM business_rows WHERE city IS NOT NULL"
