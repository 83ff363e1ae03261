"""Declared schemas of the raw inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The fields of one listing file, every one of them text.
LISTING_FILE_FIELDS = (
    "id", "name", "host_id", "neighbourhood", "latitude", "longitude", "room_type",
    "price", "minimum_nights", "number_of_reviews", "last_review",
)
LISTING_FILE = _struct(*[(n, StringType()) for n in LISTING_FILE_FIELDS])

# Listing file lines as loaded: the file fields plus where the file came from.
LISTING_ROWS = _struct(
    *[(n, StringType()) for n in LISTING_FILE_FIELDS],
    ("src_city", StringType()),
    ("src_date", DateType()),
    ("loaded_at", TimestampType()),
)

HOURS = _struct(*[(d, StringType()) for d in (
    "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")])

# One business record of the JSON Lines business file.
BUSINESS_ROWS = _struct(
    ("business_id", StringType()),
    ("name", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("stars", DoubleType()),
    ("review_count", LongType()),
    ("is_open", LongType()),
    ("categories", StringType()),
    ("hours", HOURS),
)

CATALOG_PAGES = _struct(
    ("page_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)

SEARCH_SCOPE = _struct(("city", StringType()), ("category", StringType()))

SEARCH_REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("city", StringType()),
    ("category", StringType()),
)

# Typed listings, one row per loaded line.
LISTINGS = _struct(
    ("listing_id", LongType()),
    ("name", StringType()),
    ("city", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("price", IntegerType()),
    ("number_of_reviews", IntegerType()),
    ("src_date", DateType()),
    ("loaded_at", TimestampType()),
)

# The current version of every listing.
CURRENT_LISTINGS = _struct(
    ("listing_id", LongType()),
    ("city", StringType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("price", IntegerType()),
    ("number_of_reviews", IntegerType()),
    ("src_date", DateType()),
    ("loaded_at", TimestampType()),
)

# What a listing looked like, from one snapshot up to another.
LISTING_HISTORY = _struct(
    ("listing_id", LongType()),
    ("city", StringType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("price", IntegerType()),
    ("number_of_reviews", IntegerType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
)

LISTING_SCORES = _struct(
    ("listing_id", LongType()),
    ("city", StringType()),
    ("category", StringType()),
    ("score", LongType()),
)

LISTING_NAMES = _struct(("listing_id", LongType()), ("name", StringType()))

RANKED_LISTINGS = _struct(
    ("city", StringType()),
    ("category", StringType()),
    ("rank", IntegerType()),
    ("listing_id", LongType()),
    ("name", StringType()),
    ("score", LongType()),
)

BUSINESSES = _struct(
    ("business_id", StringType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("stars", DoubleType()),
    ("review_count", LongType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
)

CATEGORY_DICTIONARY = _struct(("id", IntegerType()), ("name", StringType()))
CATEGORY_BRIDGE = _struct(
    ("business_id", StringType()), ("category", StringType()), ("category_id", IntegerType()))
BUSINESS_POINTS = _struct(
    ("business_id", StringType()), ("lon", DoubleType()), ("lat", DoubleType()), ("wkt", StringType()))

REQUEST_ANSWERS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("city", StringType()),
    ("category", StringType()),
    ("status", StringType()),
    ("rank", IntegerType()),
    ("listing_id", LongType()),
    ("name", StringType()),
    ("score", LongType()),
)

# One check row per delivered listing file.
FILE_REPORT = _struct(
    ("src_city", StringType()),
    ("src_date", DateType()),
    ("loaded_at", TimestampType()),
    ("lines", LongType()),
    ("listings", LongType()),
    ("repeated_lines", LongType()),
    ("missing_point", LongType()),
    ("missing_price", LongType()),
    ("late", BooleanType()),
    ("redelivered", BooleanType()),
)
