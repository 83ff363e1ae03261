"""DuckDB SQL that states what the listing jobs return, as a check of them.

The queries read the raw input tables as views named after them.  They are
written for clarity, not speed, and share no code with the Spark plans.
"""

from __future__ import annotations


def _trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def decimal_cast(col: str) -> str:
    """SQL for reading trimmed decimal or scientific text as a double."""
    t = _trimmed(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def integer_cast(col: str) -> str:
    """SQL for reading trimmed integer text, truncated toward zero, as an INT."""
    t = _trimmed(col)
    digits = f"ltrim(regexp_extract({t}, '^[+-]?([0-9]*)', 1), '0')"
    magnitude = f"CASE WHEN {digits} = '' THEN 0 WHEN length({digits}) <= 10 THEN CAST({digits} AS BIGINT) END"
    signed = f"(CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END) * ({magnitude})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"AND {signed} BETWEEN -2147483648 AND 2147483647 THEN CAST({signed} AS INTEGER) END"
    )


TYPED_LISTINGS = f"""typed_listings AS (
  SELECT TRY_CAST(id AS BIGINT) AS listing_id, name, src_city AS city,
    {decimal_cast('latitude')} AS latitude,
    {decimal_cast('longitude')} AS longitude,
    {integer_cast('price')} AS price,
    {integer_cast('number_of_reviews')} AS number_of_reviews,
    src_date, loaded_at
  FROM listing_rows
)"""

CURRENT_LISTINGS = """current_listings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY src_date DESC, loaded_at DESC) AS rn
    FROM typed_listings) t
  WHERE rn = 1
)"""

LISTING_INGEST_SQL = f"""WITH {TYPED_LISTINGS}
SELECT listing_id, name, city, latitude, longitude, price, number_of_reviews, src_date, loaded_at
FROM typed_listings"""

CITY_LISTING_LOAD_SQL = LISTING_INGEST_SQL + "\nWHERE city = 'Vellmont'"

LISTING_SNAPSHOT_MERGE_SQL = f"""WITH {TYPED_LISTINGS}, {CURRENT_LISTINGS}
SELECT listing_id, city, name, latitude, longitude, price, number_of_reviews, src_date
FROM current_listings"""

LISTING_CSV_ROUNDTRIP_SQL = """SELECT id, name, host_id, neighbourhood, latitude, longitude, room_type, price,
  minimum_nights, number_of_reviews, last_review
FROM listing_rows"""

LISTING_COORDINATE_CAST_SQL = f"""SELECT text, {decimal_cast('text')} AS value
FROM (SELECT latitude AS text FROM listing_rows UNION SELECT longitude FROM listing_rows) t
WHERE text IS NOT NULL"""

LISTING_INTEGER_CAST_SQL = f"""SELECT text, {integer_cast('text')} AS value
FROM (SELECT price AS text FROM listing_rows UNION SELECT number_of_reviews FROM listing_rows) t
WHERE text IS NOT NULL"""

LISTING_VALIDATION_REPORT_SQL = f"""WITH flagged AS (
  SELECT *,
    {decimal_cast('latitude')} AS lat, {decimal_cast('longitude')} AS lon,
    {integer_cast('price')} AS price_value
  FROM listing_rows
), files AS (
  SELECT src_city, src_date, loaded_at,
    count(*) AS lines,
    count(DISTINCT id) AS listings,
    count(*) - count(DISTINCT (id, name, host_id, neighbourhood, latitude, longitude, room_type, price,
                               minimum_nights, number_of_reviews, last_review)) AS repeated_lines,
    count(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
                     OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180) AS missing_point,
    count(*) FILTER (WHERE price_value IS NULL) AS missing_price
  FROM flagged GROUP BY src_city, src_date, loaded_at
)
SELECT f.src_city, f.src_date, f.loaded_at,
  CAST(lines AS BIGINT) AS lines, CAST(listings AS BIGINT) AS listings,
  CAST(repeated_lines AS BIGINT) AS repeated_lines, CAST(missing_point AS BIGINT) AS missing_point,
  CAST(missing_price AS BIGINT) AS missing_price,
  EXISTS (SELECT 1 FROM files g WHERE g.src_city = f.src_city AND g.src_date > f.src_date
          AND g.loaded_at < f.loaded_at) AS late,
  EXISTS (SELECT 1 FROM files g WHERE g.src_city = f.src_city AND g.src_date = f.src_date
          AND g.loaded_at <> f.loaded_at) AS redelivered
FROM files f"""

SHARED_CITIES_BY_DATA_SQL = """SELECT l.city, CAST(l.listings AS BIGINT) AS listings, CAST(b.businesses AS BIGINT) AS businesses
FROM (SELECT src_city AS city, count(DISTINCT id) AS listings FROM listing_rows GROUP BY src_city) l
JOIN (SELECT city, count(DISTINCT business_id) AS businesses FROM business_rows GROUP BY city) b
  ON l.city = b.city"""
