"""Date-partitioned Parquet copy of the activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.time import parse_utc_instant, utc_date

PARTITION_COLUMN = "dt"


def with_start_date_partition(df: DataFrame, column: str = PARTITION_COLUMN) -> DataFrame:
    """Add ``dt``: the UTC date of the activity's ``start_date`` (null when it does not read)."""
    return df.withColumn(column, utc_date(parse_utc_instant(F.col("start_date"))))


def append_parquet_partitioned(df: DataFrame, path: str, column: str = PARTITION_COLUMN) -> None:
    """Append rows under ``path/dt=YYYY-MM-DD/`` (null dates in the default partition).

    A ``rebalance`` hint on ``dt`` lets adaptive execution split a busy day into
    several files and merge quiet days, instead of one task per day; reads that
    filter on ``dt`` then prune whole folders."""
    out = df if column in df.columns else with_start_date_partition(df, column)
    (out.hint("rebalance", column)
     .write.mode("append").partitionBy(column).parquet(path))


def read_partitioned(spark, path: str) -> DataFrame:
    """The partitioned folder back as one table, ``dt`` as a date column."""
    return spark.read.parquet(path).withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("date"))
