"""The live load: from the accounts' tokens to rows of the activity table in one run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.functions.json import usable_response
from pacekeeper.operators.listing import explode_listing_ids
from pacekeeper.operators.validation import quarantine_rejects
from pacekeeper.plans.fetch import fetch_live_details, read_landed, scan_live_pages
from pacekeeper.plans.ingest import activity_batch, append_batch
from pacekeeper.sources.api import RetryPolicy, TokenProvider, Transport, http_get


def _loaded_rounds(spark: SparkSession, path: str) -> tuple[int, int]:
    """The last listing and detail rounds that earlier runs on this landing folder loaded."""
    loaded = read_landed(spark, path)
    last = loaded.agg(F.max("listing_round"), F.max("detail_round")).first() if loaded is not None else (None, None)
    return last[0] or 0, last[1] or 0


def load_live_activities(accounts: DataFrame, base_url: str, tokens: TokenProvider, landing_dir: str, *,
                         parquet_path: str | None = None, jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                         rejects_path: str | None = None, max_pages: int | None = 1, per_page: int = 10, load_ts=None,
                         round_limit: int = 5, partitions: int | None = None, max_concurrent_per_account: int = 2,
                         transport: Transport = http_get, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """List the accounts' activities, fetch each one's document and append the parsed rows.

    The newest ``max_pages`` pages of ``per_page`` activities are loaded per account (``None``:
    all pages).  Rows go to the date-partitioned Parquet copy and/or the JDBC table, refused
    responses to ``rejects_path``.  Returns the outcome per requested activity.

    ``landing_dir`` belongs to one load: start the next one with a new folder.  A rerun with the
    same folder finishes a load that was stopped or had failed calls.  It asks for no finished
    page or document again and appends only what arrived since the last finished append.  A run
    that stops in the middle of an append repeats it, as the table is append-only and keyless."""
    spark, folder = accounts.sparkSession, landing_dir.rstrip("/")
    calls = {"partitions": partitions, "transport": transport, "policy": policy}
    pages = scan_live_pages(accounts, base_url, tokens, f"{folder}/listings", max_pages=max_pages, per_page=per_page, **calls)
    listed = explode_listing_ids(pages.where(usable_response(pages, "array")), n=None).where("activity_id is not null")
    outcomes = fetch_live_details(listed.select("account_id", "activity_id"), base_url, tokens, f"{folder}/details",
                                  round_limit=round_limit, max_concurrent_per_account=max_concurrent_per_account, **calls)
    details, listings = (read_landed(spark, f"{folder}/{part}") for part in ("details", "listings"))
    if details is None:  # nothing was listed
        details = spark.createDataFrame([], "account_id string, activity_id long, status int, fetched_at timestamp, body string, body_kind string, round int")
    if listings is None:
        return outcomes
    # whole rounds are loaded, so a plain filter tells what is new
    seen_listings, seen_details = _loaded_rounds(spark, f"{folder}/loaded")
    new_listings, new_details = listings.where(F.col("round") > seen_listings), details.where(F.col("round") > seen_details)
    last = [df.agg(F.max("round")).first()[0] for df in (new_listings, new_details)]
    if last == [None, None]:
        return outcomes
    if rejects_path:
        quarantine_rejects(new_listings, new_details).write.mode("append").parquet(rejects_path)
    if last[1] is not None:
        append_batch(activity_batch(new_details, load_ts or datetime.now(timezone.utc)), parquet_path, jdbc_url, jdbc_properties)
    spark.createDataFrame([tuple(last)], "listing_round int, detail_round int").write.mode("append").parquet(f"{folder}/loaded")
    return outcomes
