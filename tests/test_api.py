"""Live fetch steps with an in-process stand-in for the API: tokens, headers,
retries, round landing and resume.  No network and no server."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from pacekeeper.plans.fetch import fetch_details_in_rounds, walk_listing_pages
from pacekeeper.sources.api import (RetryPolicy, TokenExchange, call_with_retries, fetch_detail_round,
                                    fetch_listing_round, refresh_tokens)

BASE = "https://api.example.test"


def fresh_token(account_id: str) -> str:
    """A made-up access token, different on every exchange."""
    return f"made-up-token-{account_id}-{uuid.uuid4().hex}"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def listing_server(url, headers):  # made up for the test
    """Stand-in listing endpoint: account a1 has 25 activities, a2 has 10, a3 is unauthorized."""
    assert "token" not in url
    q = dict(p.split("=") for p in url.split("?", 1)[1].split("&"))
    page, per_page = int(q["page"]), int(q["per_page"])
    auth = headers.get("Authorization", "")
    acc = auth.split("made-up-token-")[1].rsplit("-", 1)[0]
    total = {"a1": 25, "a2": 10}.get(acc)
    if total is None:
        return 401, '{"message":"Authorization Error"}'
    ids = list(range(1, total + 1))[(page - 1) * per_page: page * per_page]
    return 200, json.dumps([{"id": 1000 * int(acc[1]) + i, "auth": digest(auth)} for i in ids])


def test_retries_only_throttled_and_server_errors():
    calls, waits = [], []

    def flaky(url, headers):
        calls.append(url)
        return {1: (429, "{}"), 2: (503, ""), 3: (200, "{}")}[len(calls)]

    assert call_with_retries(flaky, "u", {}, RetryPolicy(max_attempts=5, base_delay_s=1), waits.append) == (200, "{}", 3)
    assert waits == [1, 2]
    calls.clear()
    assert call_with_retries(lambda u, h: (calls.append(u), (404, "nf"))[1], "u", {}, RetryPolicy(), waits.append)[0] == 404
    assert len(calls) == 1
    always = call_with_retries(lambda u, h: (500, ""), "u", {}, RetryPolicy(max_attempts=3), lambda s: None)
    assert always == (500, "", 3)


def test_listing_round_sends_token_in_header_once_per_task(spark):
    reqs = spark.createDataFrame([("a1", p, 10) for p in (1, 2, 3)] + [("a2", 1, 10)],
                                 "account_id string, page int, per_page int")
    out = fetch_listing_round(reqs, BASE, fresh_token, transport=listing_server, partitions=1,
                              sleep=lambda s: None).collect()
    assert sorted((r.account_id, r.page, r.status) for r in out) == [("a1", 1, 200), ("a1", 2, 200),
                                                                      ("a1", 3, 200), ("a2", 1, 200)]
    for acc in ("a1", "a2"):
        used = {e["auth"] for r in out if r.account_id == acc for e in json.loads(r.body)}
        assert len(used) == 1
    assert not any("made-up-token" in str(v) for r in out for v in r)


def test_walk_stops_at_short_or_failed_page_and_resumes(spark):
    accounts = spark.createDataFrame([("a1",), ("a2",), ("a3",)], "account_id string")

    def fetch(reqs):
        return fetch_listing_round(reqs, BASE, fresh_token, transport=listing_server, sleep=lambda s: None)

    landing = tempfile.mkdtemp(prefix="pacekeeper-landing-")
    with pytest.raises(RuntimeError):
        walk_listing_pages(accounts, fetch, landing, max_pages=None, per_page=10, max_rounds=1)
    pages = walk_listing_pages(accounts, fetch, landing, max_pages=None, per_page=10).collect()
    got = sorted((r.account_id, r.page, r.status, len(json.loads(r.body))) for r in pages)
    # a1: 10, 10, 5 -> stops after the short page 3; a2: 10 then an empty page 2; a3: 401 on page 1
    assert got == [("a1", 1, 200, 10), ("a1", 2, 200, 10), ("a1", 3, 200, 5),
                   ("a2", 1, 200, 10), ("a2", 2, 200, 0), ("a3", 1, 401, 1)]
    landed = spark.read.option("recursiveFileLookup", "true").parquet(landing)
    assert landed.groupBy("account_id", "page").count().where("count > 1").count() == 0


def test_max_pages_bounds_the_walk(spark):
    accounts = spark.createDataFrame([("a1",)], "account_id string")
    pages = walk_listing_pages(
        accounts, lambda r: fetch_listing_round(r, BASE, fresh_token, transport=listing_server),
        tempfile.mkdtemp(prefix="pacekeeper-landing-"), max_pages=2, per_page=10).collect()
    assert sorted(r.page for r in pages) == [1, 2]


def detail_server(counts):
    """Stand-in detail endpoint: id 1 is fine, 2 is throttled twice, 3 is missing, 4 always fails.

    Calls are counted in files below ``counts``, which all Python workers share."""
    def serve(url, headers):
        aid = int(url.rsplit("/", 1)[1])
        key = os.path.join(counts, str(aid))
        n = int(open(key).read()) + 1 if os.path.exists(key) else 1
        with open(key, "w") as f:
            f.write(str(n))
        if aid == 1 or (aid == 2 and n > 2):
            return 200, json.dumps({"id": aid, "name": "made-up activity"})
        if aid == 2:
            return 429, '{"message":"Rate Limit Exceeded"}'
        if aid == 3:
            return 404, '{"message":"Record Not Found"}'
        return 502, "<html>bad gateway</html>"

    return serve


COUNTS = tempfile.mkdtemp(prefix="pacekeeper-calls-")


def test_detail_rounds_retry_only_retryable(spark):
    reqs = spark.createDataFrame([("a1", i) for i in (1, 2, 3, 4)], "account_id string, activity_id bigint")
    one_try = RetryPolicy(max_attempts=1)

    def fetch(r):
        return fetch_detail_round(r, BASE, fresh_token, transport=detail_server(COUNTS), policy=one_try,
                                  max_concurrent_per_account=2)

    out = {r.activity_id: r for r in fetch_details_in_rounds(
        reqs, fetch, tempfile.mkdtemp(prefix="pacekeeper-landing-"), round_limit=4,
        policy=RetryPolicy(base_delay_s=0), sleep=lambda s: None).collect()}
    assert (out[1].attempts, out[1].final_status, out[1].succeeded) == (1, 200, True)
    assert (out[2].attempts, out[2].final_status, out[2].succeeded) == (3, 200, True)
    assert (out[3].attempts, out[3].final_status, out[3].succeeded) == (1, 404, False)
    assert (out[4].attempts, out[4].final_status, out[4].succeeded) == (4, 502, False)
    assert out[3].first_ok_at is None and out[2].first_ok_at is not None


def test_token_exchange_and_refresh_outcomes(spark):
    posted = []

    def token_endpoint(url, payload):
        posted.append(payload)
        if payload["refresh_token"] == "made-up-refresh-bad":
            return 400, '{"message":"Bad Request"}'
        return 200, '{"access_token":"made-up-access","expires_at":1}'

    def secrets(acc):  # made-up credentials for the test
        return {"client_id": "1", "client_secret": "made-up-secret", "refresh_token": f"made-up-refresh-{acc}"}

    exchange = TokenExchange("https://auth.example.test/oauth/token", secrets, post=token_endpoint)
    assert exchange("ok") == "made-up-access"
    assert posted[-1]["grant_type"] == "refresh_token"
    with pytest.raises(PermissionError):
        exchange("bad")
    accounts = spark.createDataFrame([("ok", "active"), ("bad", "expired"), ("gone", "revoked")],
                                     "account_id string, token_state string")
    out = {r.account_id: r for r in refresh_tokens(accounts, exchange).collect()}
    assert out["ok"].refreshed and not out["bad"].refreshed and out["bad"].error == "PermissionError"
    assert not out["gone"].refreshed and out["gone"].error == "skipped: revoked"
    assert not any("made-up-access" in str(v) or "made-up-secret" in str(v) for r in out.values() for v in r)


def test_detail_requests_spread_a_heavy_account(spark):
    reqs = spark.range(200).select(F.lit("heavy").alias("account_id"), F.col("id").alias("activity_id"))
    out = fetch_detail_round(reqs, BASE, fresh_token, transport=lambda u, h: (200, "{}"), partitions=8,
                             max_concurrent_per_account=3)
    per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert 1 < len(per_task) <= 3
    assert sum(r["count"] for r in per_task) == 200


def test_walk_with_no_accounts_is_empty(spark):
    accounts = spark.createDataFrame([], "account_id string")
    pages = walk_listing_pages(accounts, lambda r: fetch_listing_round(r, BASE, fresh_token, transport=listing_server),
                               tempfile.mkdtemp(prefix="pacekeeper-landing-"), max_pages=None, per_page=10)
    assert pages.count() == 0 and "body" in pages.columns


def test_live_helpers_compose_the_rounds(spark):
    from pacekeeper.plans.fetch import fetch_live_details, scan_live_pages
    accounts = spark.createDataFrame([("a1",), ("a2",)], "account_id string")
    pages = scan_live_pages(accounts, BASE, fresh_token, tempfile.mkdtemp(prefix="pacekeeper-landing-"),
                            max_pages=None, per_page=10, transport=listing_server).collect()
    assert sorted((r.account_id, r.page) for r in pages) == [("a1", 1), ("a1", 2), ("a1", 3), ("a2", 1), ("a2", 2)]
    reqs = spark.createDataFrame([("a1", 1), ("a1", 3)], "account_id string, activity_id bigint")
    out = {r.activity_id: r for r in fetch_live_details(
        reqs, BASE, fresh_token, tempfile.mkdtemp(prefix="pacekeeper-landing-"), transport=detail_server(COUNTS),
        policy=RetryPolicy(base_delay_s=0)).collect()}
    assert out[1].succeeded and not out[3].succeeded and out[3].final_status == 404


def test_refused_grant_is_an_outcome_not_a_failure(spark):
    def tokens(account_id):
        if account_id == "gone":
            raise PermissionError("revoked")
        return fresh_token(account_id)

    reqs = spark.createDataFrame([("a1", 1, 10), ("gone", 1, 10), ("gone", 2, 10)],
                                 "account_id string, page int, per_page int")
    out = sorted((r.account_id, r.page, r.status, r.body, r.attempts) for r in
                 fetch_listing_round(reqs, BASE, tokens, transport=listing_server, sleep=lambda s: None).collect())
    assert out[0][:3] == ("a1", 1, 200)
    assert out[1:] == [("gone", 1, 401, None, 0), ("gone", 2, 401, None, 0)]


def test_token_outage_can_be_retried_and_401_is_final(spark):
    calls = spark.sparkContext.accumulator(0)

    def tokens(account_id):
        if account_id == "down":
            raise ConnectionError("token endpoint is down")
        return "stale"

    def refuse(url, headers):
        calls.add(1)
        return 401, None

    reqs = spark.createDataFrame([("a1", 1, 10), ("down", 1, 10)], "account_id string, page int, per_page int")
    fetched = fetch_listing_round(reqs, BASE, tokens, transport=refuse, sleep=lambda s: None)
    assert sorted((r.account_id, r.status, r.attempts) for r in fetched.collect()) == [("a1", 401, 1), ("down", 503, 0)]
    assert calls.value == 1


def test_requests_run_in_several_tasks(spark):
    reqs = spark.range(400).selectExpr("concat('a', id % 50) account_id", "id activity_id")
    out = fetch_detail_round(reqs, BASE, lambda a: "t", transport=lambda url, headers: (404, None), sleep=lambda s: None)
    assert out.select(F.spark_partition_id()).distinct().count() > 1


def test_rerun_asks_only_for_unfinished_documents(spark):
    reqs = spark.createDataFrame([("a1", i) for i in (1, 3, 4)], "account_id string, activity_id bigint")
    landing, counts = (tempfile.mkdtemp(prefix="pacekeeper-rerun-") for _ in range(2))
    for _ in range(2):
        fetch_details_in_rounds(
            reqs, lambda r: fetch_detail_round(r, BASE, fresh_token, transport=detail_server(counts), policy=RetryPolicy(max_attempts=1)),
            landing, round_limit=1, sleep=lambda s: None).collect()
    assert {i: int(open(os.path.join(counts, str(i))).read()) for i in (1, 3, 4)} == {1: 1, 3: 1, 4: 2}


def test_responses_leave_the_task_every_few_calls():
    from pyarrow import RecordBatch

    from pacekeeper.sources.api import CALLS_PER_BATCH, _few_at_a_time

    taken = []

    def requests():
        for n in (250, 0, 3):
            taken.append(n)
            yield RecordBatch.from_pydict({"activity_id": list(range(n))})

    parts = _few_at_a_time(requests())
    assert next(parts).num_rows == CALLS_PER_BATCH == 100 and taken == [250]
    assert [p.num_rows for p in parts] == [100, 50, 3]
