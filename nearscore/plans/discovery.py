"""City discovery: which cities have listing files and businesses.

The listing-data catalogue is a set of saved HTML pages whose links point at
``.../COUNTRY/REGION/CITY-SLUG/DATE/data/listings.csv.gz`` files.  A city is
offered when it has a full listing file in the catalogue and the business
file names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearscore.functions.html import anchor_attribute_texts, decode_references, href_of, url_slug

LISTING_FILE_MARK = "listings.csv"
SUMMARY_MARK = "visualisations"


def page_links(pages: DataFrame) -> DataFrame:
    """One row per anchor start tag of every page: page_id, position, href.

    ``href`` is null for anchors without one; its character references are
    decoded and it is otherwise unchanged.
    """
    anchors = pages.select(
        "page_id", F.posexplode(anchor_attribute_texts(F.col("html"))).alias("pos", "attrs")
    )
    return anchors.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        decode_references(href_of(F.col("attrs"))).alias("href"),
    )


def listing_file_links(links: DataFrame) -> DataFrame:
    """Links to full listing files (not summaries) with the city slug of each."""
    href = F.col("href")
    return links.where(
        href.isNotNull() & href.contains(LISTING_FILE_MARK) & ~href.contains(SUMMARY_MARK)
    ).select("page_id", "position", "href", url_slug(href).alias("slug"))


def catalog_cities(file_links: DataFrame) -> DataFrame:
    """Distinct non-null slugs, compared exactly."""
    return file_links.where(F.col("slug").isNotNull()).select("slug").distinct()


def business_cities(businesses: DataFrame) -> DataFrame:
    """Distinct lower-cased business cities; nulls dropped, spaces kept."""
    return (
        businesses.where(F.col("city").isNotNull())
        .select(F.lower(F.col("city")).alias("city"))
        .distinct()
    )


def shared_cities(slugs: DataFrame, cities: DataFrame) -> DataFrame:
    """Slugs that equal a lower-cased business city exactly."""
    return (
        slugs.select(F.col("slug").alias("city"))
        .join(cities.select("city"), "city", "left_semi")
    )


def shared_cities_by_data(listing_rows: DataFrame, business_rows: DataFrame) -> DataFrame:
    """Listing cities that businesses spell exactly the same, with counts.

    ``listings`` counts distinct listing ids loaded for the city, and
    ``businesses`` distinct business ids whose city text equals it.
    """
    listing_counts = listing_rows.groupBy(F.col("src_city").alias("city")).agg(
        F.count_distinct("id").alias("listings")
    )
    business_counts = (
        business_rows.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count_distinct("business_id").alias("businesses"))
    )
    return listing_counts.join(business_counts, "city", "inner").select(
        "city", F.col("listings").cast("bigint"), F.col("businesses").cast("bigint")
    )


def discover_shared_cities(pages: DataFrame, businesses: DataFrame) -> DataFrame:
    """Cities with full listing files in the catalogue that the business file names."""
    return shared_cities(catalog_cities(listing_file_links(page_links(pages))), business_cities(businesses))
