"""What activities looked like over time, from the documents of repeated fetches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.functions.keys import content_key
from pacekeeper.functions.time import utc_date
from pacekeeper.operators.details import newest_usable, usable_details
from pacekeeper.operators.parsing import parse_document
from pacekeeper.session import settle

#: Columns of the activity table that a version shows.
SHOWN = ("name", "sport_type", "start_date", "distance", "moving_time", "gear_id")


def _changes(versions: DataFrame, *within: str) -> DataFrame:
    """Rows that differ from the one fetched before them, per activity and equal values in ``within``."""
    by_time = Window.partitionBy("activity_id", *within).orderBy("fetched_at")
    return (versions.withColumn("_before", F.lag("content").over(by_time))
            .where("_before is null or _before != content").drop("_before"))


def activity_versions(details: DataFrame) -> DataFrame:
    """``activity_id, version, valid_from, valid_to`` and the columns ``SHOWN`` per version of an activity.

    A version lasts from the fetch that first shows it to the next fetch that shows another one;
    ``valid_to`` is null for the current version.  All columns that the load keeps are compared.
    A version that comes back later is a new one.  Of several documents fetched at the same
    instant, the one that a load would take counts.

    Fetches are first thinned out day by day, so that an activity that is fetched all the time
    is spread over tasks and only its changes meet in one."""
    fetched = (usable_details(details).where("activity_id is not null").groupBy("activity_id", "fetched_at").agg(newest_usable().alias("r"))
               .select("activity_id", "fetched_at", parse_document("r.body").alias("d")))
    versions = settle(fetched.select("activity_id", "fetched_at", content_key("d").alias("content"), *[F.col(f"d.{c}").alias(c) for c in SHOWN]), "versions")
    changes = _changes(_changes(versions.withColumn("day", utc_date(F.col("fetched_at"))), "day"))
    by_time = Window.partitionBy("activity_id").orderBy("fetched_at")
    return changes.select("activity_id", F.row_number().over(by_time).alias("version"), F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(by_time).alias("valid_to"), *SHOWN)


def as_of(versions: DataFrame, moment: datetime) -> DataFrame:
    """The version of each activity that was valid at ``moment``; activities first seen later are left out."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
