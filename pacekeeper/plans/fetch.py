"""Fetch jobs: listing walks, id extraction, detail lookups and retry rounds.

Live fetching works in rounds.  Each round is one distributed call step whose
responses are written to a landing folder before anything reads them, so an
action or a task retry never repeats a call, and a stopped job resumes from
what it landed.  Recorded tables replay the same rounds through
``pacekeeper.sources.recorded``."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pacekeeper.functions.json import LANDED_KIND, usable_response, with_body_kind
from pacekeeper.functions.requests import detail_path, listing_path
from pacekeeper.operators import details as D
from pacekeeper.operators import listing as L
from pacekeeper.session import ensure_json_settings, new_scratch_path
from pacekeeper.sources import tables
from pacekeeper.sources.api import (RetryPolicy, TokenProvider, Transport, fetch_detail_round, fetch_listing_round,
                                    http_get, refresh_tokens)
from pacekeeper.sources.recorded import RecordedListing

FetchRound = Callable[[DataFrame], DataFrame]


# --- landing -----------------------------------------------------------------------

def _land(df: DataFrame, landing_dir: str, round_no: int) -> DataFrame:
    """Write one round once (a fresh folder per attempt) and read it back with the
    schema it was written with (no footer-reading job per round)."""
    path = f"{landing_dir.rstrip('/')}/round-{round_no:05d}-{uuid.uuid4().hex[:8]}"
    out = df.withColumn("round", F.lit(round_no))
    out.write.parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    """Everything landed so far, or None when nothing was landed yet."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(landing_dir)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _newest_per(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row with the latest ``fetched_at`` (landed twice after a crash: keep one)."""
    return (df.groupBy(*keys).agg(F.max(F.struct("fetched_at", *[c for c in cols if c != "fetched_at"]))
                                  .alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols]))


# --- listing walk ------------------------------------------------------------------

def _continues(max_pages: int | None) -> F.Column:
    """Paging goes on after this landed page (decided once, when the page is landed,
    from its ``body_kind``)."""
    more = L.page_continues("status", "body", F.col("per_page"), F.col(LANDED_KIND))
    if max_pages is not None:
        more = more & (F.col("page") < max_pages)
    return more


def _passing_failure() -> F.Column:
    """A throttled (429) or failed (5xx) response, which is worth asking again."""
    return (F.col("status") == 429) | F.col("status").between(500, 599)


def _next_pages(landed: DataFrame) -> DataFrame:
    """Requests for accounts whose last landed page says paging goes on."""
    return landed.where(F.col("continues")).select("account_id", (F.col("page") + 1).alias("page"), "per_page")


def walk_listing_pages(accounts: DataFrame, fetch_round: FetchRound, landing_dir: str, *,
                       max_pages: int | None = 1, per_page: int | None = 10,
                       max_rounds: int | None = None) -> DataFrame:
    """Walk each account's listing pages in rounds, one page per account per round.

    A page is kept, and the account stops after it, when its status is not 200,
    its body is not a JSON array, or the array is shorter than the page size; an
    account also stops at a page with no response, which is not kept.  With
    ``per_page=None`` each account's page size is the one its page 1 answered
    with.  Rounds already in ``landing_dir`` are not fetched again: the walk
    resumes after the last landed page of each account, or with that page if it was
    throttled or failed.  Each round lands its
    responses with the continue-or-stop decision, so the next round's requests
    come from a plain column filter over what was just written.

    Returns ``account_id, page, per_page, status, fetched_at, body, body_kind`` of
    every kept page."""
    spark = accounts.sparkSession
    ensure_json_settings(spark)
    cols = ["account_id", "page", "per_page", "status", "fetched_at", "body"]
    acc = accounts.select("account_id").distinct()
    landed = read_landed(spark, landing_dir)
    first = acc.select("account_id", F.lit(1).alias("page"), F.lit(per_page).cast("int").alias("per_page"))
    if landed is None:
        pending, round_no = first, 1
    else:
        last = _newest_per(landed, ["account_id", "page"], ["fetched_at", "per_page", "status", "body", "round"])
        tail = _newest_per(last, ["account_id"], ["page", "per_page", "status", "fetched_at", "body", "round"])
        started = tail.select("account_id")
        resumed = (with_body_kind(tail.join(acc, "account_id", "left_semi"))
                   .withColumn("continues", _continues(max_pages)))
        again = resumed.where(_passing_failure()).select("account_id", "page", "per_page")
        pending = (_next_pages(resumed.where(~_passing_failure())).unionByName(again)
                   .unionByName(first.join(started, "account_id", "left_anti")))
        round_no = (landed.agg(F.max("round")).first()[0] or 0) + 1
    rounds = 0
    more = not pending.isEmpty()
    while more:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"listing walk did not finish within {max_rounds} rounds")
        # Count the accounts that go on while the round is written: no extra job.
        going_on = Observation(f"listing-round-{round_no}")
        responses = (with_body_kind(fetch_round(pending).select(*cols))
                     .withColumn("continues", _continues(max_pages))
                     .observe(going_on, F.count_if(F.col("continues")).alias("n")))
        pending = _next_pages(_land(responses, landing_dir, round_no))
        more = (going_on.get.get("n") or 0) > 0
        round_no += 1
        rounds += 1
    landed = read_landed(spark, landing_dir)
    if landed is None:  # no account to walk
        return spark.createDataFrame([], "account_id string, page int, per_page int, status int, "
                                         "fetched_at timestamp, body string, body_kind string")
    kept = landed.where(F.col("status").isNotNull()).select(*cols, LANDED_KIND)
    return _newest_per(kept, ["account_id", "page"], ["per_page", "status", "fetched_at", "body", LANDED_KIND])


def scan_activity_pages(spark: SparkSession, tables_dir: str, max_pages: int = 1, per_page: int = 10) -> DataFrame:
    """Each account's raw listing responses, page by page up to ``max_pages``, replayed
    from the recorded listing responses through the same rounds a live scan runs."""
    recorded = RecordedListing(tables.listing_pages(spark, tables_dir).where(F.col("page") <= max_pages))
    pages = walk_listing_pages(tables.accounts(spark, tables_dir), recorded,
                               new_scratch_path(spark, "listing-landing"),
                               max_pages=max_pages, per_page=per_page)
    return pages.select("account_id", "page", "status", "body")


def fetch_all_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full backfill: every account's pages until the first short or failed page (page
    size from its page 1), then every listed id at every position."""
    recorded = RecordedListing(tables.listing_pages(spark, tables_dir))
    pages = walk_listing_pages(tables.accounts(spark, tables_dir), recorded,
                               new_scratch_path(spark, "listing-landing"), max_pages=None, per_page=None)
    usable = pages.where(usable_response(pages, "array"))
    return L.explode_listing_ids(usable, n=None)


# --- ids and requests ----------------------------------------------------------------

def extract_activity_ids(spark: SparkSession, tables_dir: str, n: int | None = 10) -> DataFrame:
    """Ordered ids from the first ``n`` summaries of each account's newest usable page."""
    return L.extract_activity_ids(tables.listing_pages(spark, tables_dir), n)


def build_requests(spark: SparkSession, tables_dir: str, max_pages: int = 1, per_page: int = 10) -> DataFrame:
    """The request paths of a fetch run, one row per request, with no credentials:
    listing pages ``1..max_pages`` for each account, and one detail request per
    distinct listed ``(account_id, activity_id)``."""
    acc = tables.accounts(spark, tables_dir).select("account_id")
    lists = acc.select(F.lit("list").alias("kind"), "account_id",
                       F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page"),
                       F.lit(None).cast("bigint").alias("activity_id"))
    lists = lists.withColumn("path", listing_path(F.col("page"), F.lit(per_page)))
    ids = (L.extract_activity_ids(tables.listing_pages(spark, tables_dir), per_page)
           .where(F.col("activity_id").isNotNull()).select("account_id", "activity_id").distinct())
    details = ids.select(F.lit("detail").alias("kind"), "account_id", F.lit(None).cast("int").alias("page"),
                         "activity_id", detail_path(F.col("activity_id")).alias("path"))
    return lists.unionByName(details)


def fetch_activity_details(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Every listed id (first ``n`` per page) with its newest recorded detail response,
    as a left join: ids never fetched keep their row with null status and body."""
    ids = (L.extract_activity_ids(tables.listing_pages(spark, tables_dir), n)
           .where(F.col("activity_id").isNotNull()))
    return D.lookup_details(ids, tables.activity_details(spark, tables_dir))


def _request_stats(details: DataFrame) -> DataFrame:
    """Per ``(account_id, activity_id)``: newest status, attempt count, any usable."""
    ensure_json_settings(details.sparkSession)
    return (details.groupBy("account_id", "activity_id")
            .agg(F.max(F.struct("fetched_at", "status")).getField("status").alias("last_status"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.max(usable_response(details, "object")).alias("has_usable")))


def missing_detail_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ``(account_id, activity_id)`` pairs (all positions) with no usable
    detail yet, with the newest status and the number of attempts so far."""
    listed = (L.extract_activity_ids(tables.listing_pages(spark, tables_dir), None)
              .where(F.col("activity_id").isNotNull()).select("account_id", "activity_id").distinct())
    stats = _request_stats(tables.activity_details(spark, tables_dir))
    return (listed.join(stats, ["account_id", "activity_id"], "left")
            .where(~F.coalesce(F.col("has_usable"), F.lit(False)))
            .select("account_id", "activity_id", "last_status",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def refetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail requests for the missing ids of accounts whose token is still active."""
    active = tables.accounts(spark, tables_dir).where(F.col("token_state") == "active").select("account_id")
    missing = missing_detail_ids(spark, tables_dir)
    return (missing.join(active, "account_id", "left_semi")
            .select("account_id", "activity_id", detail_path(F.col("activity_id")).alias("path")))


# --- detail retry rounds -----------------------------------------------------------

def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """Final outcome per ``(account_id, activity_id)`` from its landed attempts.

    ``attempts`` counts distinct ``(status, fetched_at, body)``; the final status is
    the newest attempt's (ties: larger status); ``succeeded`` and ``first_ok_at``
    look at usable attempts.  Bodies are checked and hashed where they are read, so
    the shuffle carries no documents."""
    ensure_json_settings(attempts.sparkSession)
    distinct = attempts.select("account_id", "activity_id", "status", "fetched_at", F.sha2("body", 256).alias("body_key"),
                               usable_response(attempts, "object").alias("usable")).distinct()
    return (distinct.groupBy("account_id", "activity_id")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max(F.struct("fetched_at", "status")).getField("status").alias("final_status"),
                 F.max("usable").alias("succeeded"),
                 F.min(F.when(F.col("usable"), F.col("fetched_at"))).alias("first_ok_at")))


def fetch_details_in_rounds(requests: DataFrame, fetch_round: FetchRound, landing_dir: str, *,
                            round_limit: int = 5, policy: RetryPolicy = RetryPolicy(),
                            sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch ``(account_id, activity_id)`` requests in rounds and report the outcomes.

    Every attempt is landed.  After each round only throttled (429) and failed
    (5xx) requests are asked again, after a growing wait, up to ``round_limit``
    rounds; 401 and 404 are final.  ``fetch_round`` should make a single attempt
    per request (the rounds are the retries).  A rerun asks only for what has no final
    response in ``landing_dir`` yet."""
    pending = requests.select("account_id", "activity_id").distinct()
    earlier, landed = 0, read_landed(requests.sparkSession, landing_dir)
    if landed is not None:
        earlier = landed.agg(F.max("round")).first()[0] or 0
        final = landed.where(F.col("status").isNotNull() & ~_passing_failure()).select("account_id", "activity_id")
        pending = pending.join(final, ["account_id", "activity_id"], "left_anti")
    for round_no in range(earlier + 1, earlier + round_limit + 1):
        if pending.isEmpty():
            break
        if round_no > earlier + 1:
            sleep(policy.delay(round_no - earlier - 2))
        got = _land(with_body_kind(fetch_round(pending).select(
            "account_id", "activity_id", "status", "fetched_at", "body")), landing_dir, round_no)
        pending = got.where(_passing_failure()).select(
            "account_id", "activity_id")
    landed = read_landed(requests.sparkSession, landing_dir)
    if landed is None:  # nothing was requested
        landed = requests.sparkSession.createDataFrame(
            [], "account_id string, activity_id bigint, status int, fetched_at timestamp, body string")
    return attempt_outcomes(landed)


def fetch_with_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome per requested activity, with the recorded detail responses standing in
    for the landed attempts of the retry rounds."""
    return attempt_outcomes(tables.activity_details(spark, tables_dir))


def refresh_account_tokens(spark: SparkSession, tables_dir: str, tokens: TokenProvider) -> DataFrame:
    """Refresh every account's access token through ``tokens`` before a fetch run,
    skipping revoked grants; one outcome row per account, never a token."""
    return refresh_tokens(tables.accounts(spark, tables_dir), tokens)


# --- live runs against the API ------------------------------------------------------

def scan_live_pages(accounts: DataFrame, base_url: str, tokens: TokenProvider, landing_dir: str, *,
                    max_pages: int | None = 1, per_page: int = 10, partitions: int | None = None,
                    transport: Transport = http_get, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """List the accounts' activities from the live API: one page per account per
    round, each round landed in ``landing_dir`` (rerun with the same folder to
    resume).  ``partitions`` caps how many tasks call the API at once."""
    def fetch_round(requests: DataFrame) -> DataFrame:
        return fetch_listing_round(requests, base_url, tokens, transport=transport, policy=policy,
                                   partitions=partitions)
    return walk_listing_pages(accounts, fetch_round, landing_dir, max_pages=max_pages, per_page=per_page)


def fetch_live_details(requests: DataFrame, base_url: str, tokens: TokenProvider, landing_dir: str, *,
                       round_limit: int = 5, partitions: int | None = None, max_concurrent_per_account: int = 2,
                       transport: Transport = http_get, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Fetch detail documents for ``(account_id, activity_id)`` requests from the live
    API in retry rounds (one attempt per request per round, every attempt landed)
    and return the outcome per request; the landed attempts are the documents."""
    one_try = RetryPolicy(max_attempts=1, base_delay_s=policy.base_delay_s, max_delay_s=policy.max_delay_s)

    def fetch_round(pending: DataFrame) -> DataFrame:
        return fetch_detail_round(pending, base_url, tokens, transport=transport, policy=one_try,
                                  partitions=partitions, max_concurrent_per_account=max_concurrent_per_account)
    return fetch_details_in_rounds(requests, fetch_round, landing_dir, round_limit=round_limit, policy=policy)
