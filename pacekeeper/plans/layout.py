"""Jobs over the Parquet copy of the activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.plans.ingest import activity_batch
from pacekeeper.session import new_scratch_path
from pacekeeper.sinks.parquet import PARTITION_COLUMN, append_parquet_partitioned, read_partitioned
from pacekeeper.sources import tables


def partition_row_counts_at(spark: SparkSession, path: str) -> DataFrame:
    """Rows per ``dt`` partition of a partitioned activity folder (null dt included).
    Only the partition column is read, so no data column is scanned."""
    return (read_partitioned(spark, path).groupBy(PARTITION_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows")))


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every usable detail into a fresh partitioned folder, then count rows per ``dt``."""
    path = new_scratch_path(spark, "activities-by-date")
    append_parquet_partitioned(activity_batch(tables.activity_details(spark, tables_dir)), path)
    return partition_row_counts_at(spark, path)
