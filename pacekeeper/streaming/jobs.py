"""Streaming jobs over arriving API responses.

Each job is a streaming DataFrame builder (usable on any file, Kafka or other
stream of the same columns) plus a job that runs it over a tables folder until
caught up and returns the resulting table.  Results do not depend on the order
or size of micro-batches: every aggregate is a max over a struct or a count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekeeper.functions.json import usable_response
from pacekeeper.functions.keys import content_key
from pacekeeper.functions.time import utc_hour
from pacekeeper.operators.details import newest_usable, usable_details
from pacekeeper.operators.listing import explode_listing_ids
from pacekeeper.session import ensure_json_settings, new_scratch_path
from pacekeeper.sources import tables
from pacekeeper.streaming.state_table import batch_appender, current_rows, read_log, run_until_caught_up

DETAIL_COLUMNS = ["account_id", "activity_id", "status", "fetched_at", "body"]


def read_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<table>*.parquet`` as a stream: single files, folders of part files, and
    any later ones of that name.  The schema is fixed from the files present now."""
    path = f"{folder.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# --- newest usable version per activity -------------------------------------------

def latest_activity_state(details: DataFrame) -> DataFrame:
    """Per activity, the newest usable response so far and the usable-fetch count.
    A late-arriving older response never wins: the max is over ``fetched_at``."""
    return (usable_details(details)
            .groupBy("activity_id")
            .agg(newest_usable().alias("best"), F.count(F.lit(1)).alias("n_fetches"))
            .select("activity_id", "best.account_id", "best.fetched_at", "best.body", "n_fetches"))


def stream_latest_activity_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the state job over the detail responses until caught up; return the state table.

    ``state_dir`` holds the checkpoint and the state table; rerunning with the same
    folder resumes from the checkpoint and upserts only what arrived since."""
    base = state_dir or new_scratch_path(spark, "latest-activity-state")
    table = f"{base}/table"
    run_until_caught_up(latest_activity_state(read_stream(spark, tables_dir, tables.ACTIVITY_DETAILS,
                                                                  max_files_per_trigger)),
                        checkpoint=f"{base}/checkpoint", foreach_batch=batch_appender(table))
    log = read_log(spark, table, "activity_id bigint, account_id string, fetched_at timestamp, body string, "
                                 "n_fetches bigint")
    return current_rows(log, ["activity_id"], ["account_id", "fetched_at", "body", "n_fetches"])


# --- response counts per hour ------------------------------------------------------

def status_counts_hourly(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Responses per UTC hour of arrival, source and status.  No watermark: a late
    row is counted in its own hour (hour keys are few, so the state stays small)."""
    rows = (listing.select(F.lit("listing").alias("source"), "fetched_at", "status")
            .unionByName(details.select(F.lit("detail").alias("source"), "fetched_at", "status")))
    return (rows.groupBy("source", utc_hour(F.col("fetched_at")).alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("responses")))


def stream_status_counts_hourly(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly counts over both response tables until caught up; return the counts."""
    base = state_dir or new_scratch_path(spark, "status-counts-hourly")
    table = f"{base}/table"
    stream = status_counts_hourly(read_stream(spark, tables_dir, tables.LISTING_PAGES, max_files_per_trigger),
                                  read_stream(spark, tables_dir, tables.ACTIVITY_DETAILS, max_files_per_trigger))
    run_until_caught_up(stream, checkpoint=f"{base}/checkpoint", foreach_batch=batch_appender(table))
    log = read_log(spark, table, "source string, hour timestamp, status int, responses bigint")
    return current_rows(log, ["source", "hour", "status"], ["responses"])


# --- distinct responses ------------------------------------------------------------

def dedupe_responses(details: DataFrame) -> DataFrame:
    """Each distinct detail response once (all five columns, null equals null).
    The state keeps a SHA-256 per response, not its body."""
    keyed = details.select(*DETAIL_COLUMNS, content_key(*DETAIL_COLUMNS).alias("_key"))
    return keyed.dropDuplicates(["_key"]).drop("_key")


def stream_dedupe_responses(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the de-duplication until caught up; the Parquet sink commits each batch
    exactly once with the checkpoint, so its folder holds every distinct response once."""
    base = state_dir or new_scratch_path(spark, "dedupe-responses")
    run_until_caught_up(dedupe_responses(read_stream(spark, tables_dir, tables.ACTIVITY_DETAILS,
                                                     max_files_per_trigger)),
                        checkpoint=f"{base}/checkpoint", output_mode="append", sink_path=f"{base}/out")
    schema = "account_id string, activity_id bigint, status int, fetched_at timestamp, body string"
    return spark.read.schema(schema).parquet(f"{base}/out").select(*DETAIL_COLUMNS)


# --- ids to fetch as listing pages arrive -----------------------------------------

def latest_listing_pages(listing: DataFrame) -> DataFrame:
    """Per ``(account_id, page)`` the newest usable listing response seen so far."""
    ensure_json_settings(listing.sparkSession)
    return (listing.where(F.col("status") == 200).where(usable_response(listing, "array"))
            .groupBy("account_id", "page").agg(F.max(F.struct("fetched_at", "body")).alias("r"))
            .select("account_id", "page", "r.fetched_at", "r.body"))


def _page_ids_appender(path: str, n: int | None):
    append = batch_appender(path)

    def run(batch: DataFrame, batch_id: int) -> None:
        ids = explode_listing_ids(batch, n)
        packed = (batch.select("account_id", "page")
                  .join(ids.groupBy("account_id", "page")
                        .agg(F.sort_array(F.collect_list(F.struct("pos", "activity_id"))).alias("ids")),
                        ["account_id", "page"], "left"))
        append(packed, batch_id)

    return run


def stream_listing_ids(spark: SparkSession, tables_dir: str, n: int = 10, state_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ids to fetch from the first ``n`` summaries of each page's newest usable response.

    Each batch stores, per changed page, that page's ids (at most ``n``, or one
    page's summaries); the current ids are those of each page's newest batch."""
    base = state_dir or new_scratch_path(spark, "listing-ids")
    table = f"{base}/table"
    run_until_caught_up(latest_listing_pages(read_stream(spark, tables_dir, tables.LISTING_PAGES,
                                                         max_files_per_trigger)),
                        checkpoint=f"{base}/checkpoint", foreach_batch=_page_ids_appender(table, n))
    log = read_log(spark, table, "account_id string, page int, ids array<struct<pos:int,activity_id:bigint>>")
    pages = current_rows(log, ["account_id", "page"], ["ids"])
    return (pages.select("account_id", "page", F.explode("ids").alias("x"))
            .select("account_id", "page", "x.pos", "x.activity_id"))


# --- how long activities wait for their documents ------------------------------------

def listed_and_fetched(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Per account and activity, when it was first listed and when its first usable document came.

    One aggregation over both streams holds two times per activity, and waits for the other
    half however long that takes.  A stream-stream join would keep every response for that."""
    ensure_json_settings(listing.sparkSession)
    pages = listing.where(F.col("status") == 200).where(usable_response(listing, "array"))
    never = F.lit(None).cast("timestamp")
    listed = (explode_listing_ids(pages, None, keys=("account_id", "fetched_at")).where("activity_id is not null")
              .select("account_id", "activity_id", F.col("fetched_at").alias("listed_at"), never.alias("document_at")))
    fetched = usable_details(details).select("account_id", "activity_id", never.alias("listed_at"), F.col("fetched_at").alias("document_at"))
    return listed.unionByName(fetched).groupBy("account_id", "activity_id").agg(*[F.min(c).alias(c) for c in ("listed_at", "document_at")])


def stream_fetch_delay(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Seconds from an activity's first listing to its first document, for those listed first.

    Rerunning with the same ``state_dir`` resumes from the checkpoint."""
    base = state_dir or new_scratch_path(spark, "fetch-delay")
    table = f"{base}/table"
    stream = listed_and_fetched(read_stream(spark, tables_dir, tables.LISTING_PAGES, max_files_per_trigger),
                                read_stream(spark, tables_dir, tables.ACTIVITY_DETAILS, max_files_per_trigger))
    run_until_caught_up(stream, checkpoint=f"{base}/checkpoint", foreach_batch=batch_appender(table))
    log = read_log(spark, table, "account_id string, activity_id bigint, listed_at timestamp, document_at timestamp")
    delay = (F.unix_micros("document_at") - F.unix_micros("listed_at")) / 1e6
    return (current_rows(log, ["account_id", "activity_id"], ["listed_at", "document_at"])
            .where("document_at >= listed_at").withColumn("delay_s", delay))


# --- accounts whose calls keep failing ------------------------------------------------

OUTAGE_SECONDS = 3600


def response_outcomes(listing: DataFrame, details: DataFrame) -> DataFrame:
    """``account_id, fetched_at, failed`` per response; 404 is an answer, not a failure."""
    failed = ~F.coalesce(F.col("status").isin(200, 404), F.lit(False))
    return listing.select("account_id", "fetched_at", failed.alias("failed")).unionByName(details.select("account_id", "fetched_at", failed.alias("failed")))


def account_outages(outcomes: DataFrame, least_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Unbroken series of failed responses of an account that last ``least_seconds`` or longer.

    A series ends with the account's next answer.  One without an answer lasts until the newest
    response of any account, so an account that has gone silent is reported as well.
    Responses at the same time are added up first; failed ones among them count as earlier."""
    at_once = outcomes.groupBy("account_id", "fetched_at").agg(F.count_if("failed").alias("failures"), F.bool_or(~F.col("failed")).alias("answered"))
    in_order = Window.partitionBy("account_id").orderBy("fetched_at")
    answers_before = F.count_if("answered").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    series = (at_once.withColumn("series", F.coalesce(answers_before, F.lit(0))).groupBy("account_id", "series")
              .agg(F.min(F.when(F.col("failures") > 0, F.col("fetched_at"))).alias("started_at"),
                   F.max(F.when(F.col("answered"), F.col("fetched_at"))).alias("ended_at"), F.sum("failures").alias("failures")))
    newest = outcomes.agg(F.max("fetched_at")).scalar()
    lasted = F.unix_micros(F.coalesce("ended_at", newest)) - F.unix_micros("started_at")
    return series.where(lasted >= least_seconds * 1_000_000).select("account_id", "started_at", "ended_at", "failures")


def stream_account_outages(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Outages per account, open ones included, as of the newest response.

    The stream keeps the time and outcome of each response and no state.  Outages are worked out
    when the table is read, so late responses correct earlier alerts, and other accounts'
    responses raise the alert for an account that sends no more."""
    base = state_dir or new_scratch_path(spark, "account-outages")
    stream = response_outcomes(read_stream(spark, tables_dir, tables.LISTING_PAGES, max_files_per_trigger),
                               read_stream(spark, tables_dir, tables.ACTIVITY_DETAILS, max_files_per_trigger))
    run_until_caught_up(stream, checkpoint=f"{base}/checkpoint", output_mode="append", sink_path=f"{base}/outcomes")
    return account_outages(spark.read.schema("account_id string, fetched_at timestamp, failed boolean").parquet(f"{base}/outcomes"))
