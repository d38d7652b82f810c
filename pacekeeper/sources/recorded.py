"""Recorded API responses standing in for live calls.

A recorded source answers a round of requests with a join against responses
landed earlier, so the round runners in ``pacekeeper.plans.fetch`` replay a past
run exactly as they would drive the live API: same requests, same landing, same
stop rules.  A request with no recorded response comes back with a null status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.operators.listing import latest_listing_response
from pacekeeper.session import new_scratch_path


class RecordedListing:
    """Listing responses keyed by ``(account_id, page)``: the newest recorded
    response per page (ties: larger status, then larger body).

    The selection is computed once and written to the shared scratch folder,
    partitioned by page.  Each round first looks up which pages its requests ask
    for, so its join reads and shuffles only their folders, however many accounts
    there are, instead of the whole history."""

    def __init__(self, listing_pages: DataFrame):
        spark = listing_pages.sparkSession
        path = new_scratch_path(spark, "recorded-listing")
        latest_listing_response(listing_pages).write.partitionBy("page").parquet(path)
        self.responses = spark.read.parquet(path)

    def __call__(self, requests: DataFrame) -> DataFrame:
        pages = [row.page for row in requests.select(F.col("page").cast("int").alias("page")).distinct().collect()]
        r = self.responses.where(F.col("page").isin(pages)).select(
            "account_id", "page", F.col("per_page").alias("recorded_per_page"), "status", "fetched_at", "body")
        return (requests.select("account_id", F.col("page").cast("int").alias("page"), "per_page")
                .join(r, ["account_id", "page"], "left")
                .select("account_id", "page",
                        F.coalesce(F.col("per_page"), F.col("recorded_per_page")).cast("int").alias("per_page"),
                        "status", "fetched_at", "body", F.lit(1).alias("attempts")))
