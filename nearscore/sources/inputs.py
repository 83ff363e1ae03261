"""The raw input tables of a data folder, read with their declared schemas.

A data folder holds one Parquet table per input: ``listing_rows``,
``business_rows``, ``catalog_pages``, ``search_scope`` and
``search_requests``.  Reading with a declared schema keeps the column types
fixed whatever the files say, and lets Spark prune columns and push filters
into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nearscore import schemas

SCHEMAS = {
    "listing_rows": schemas.LISTING_ROWS,
    "business_rows": schemas.BUSINESS_ROWS,
    "catalog_pages": schemas.CATALOG_PAGES,
    "search_scope": schemas.SEARCH_SCOPE,
    "search_requests": schemas.SEARCH_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input table of ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_rows")


def business_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "business_rows")


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "catalog_pages")


def search_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "search_scope")


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "search_requests")
