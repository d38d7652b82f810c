"""Reading corpus tables and writing intermediate ones to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.session import new_scratch_path


def read(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Everything after it starts from files that every executor can read, so a lost
    executor costs only its own tasks, and expensive columns are computed once."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A key for all rows with the same text, whatever their ids."""
    return F.md5(F.coalesce(text, F.lit("")))


FILTER_BITS = 1 << 24


def mark_likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``_likely``: true where ``key`` is in column ``key`` of ``wanted``, seldom elsewhere.

    Tasks look at a bitmap of ``FILTER_BITS`` bits, whatever the sizes of the tables, so that an
    exact join after it moves few rows."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bit = F.pmod(F.xxhash64(key), F.lit(64)).cast("int")
    bitmap = (wanted.select(F.shiftright(place, 6).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
              .groupBy("_word").agg(F.bit_or("bit").alias("_bits")))
    return (rows.withColumn("_word", F.shiftright(place, 6)).join(F.broadcast(bitmap), "_word", "left")
            .withColumn("_likely", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits"))


def likely_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``; none of the others is lost."""
    return mark_likely(rows, key, wanted).where("_likely").drop("_likely")
