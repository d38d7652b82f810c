"""Read the recorded tables of an ingestion folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCOUNTS = "accounts"
LISTING_PAGES = "listing_pages"
ACTIVITY_DETAILS = "activity_details"
LANDED_DOCUMENTS = "landed_documents"
BRONZE = "activity_detail_bronze"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame; filters and projections push into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCOUNTS)


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_PAGES)


def activity_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACTIVITY_DETAILS)


def landed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_DOCUMENTS)


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BRONZE)
