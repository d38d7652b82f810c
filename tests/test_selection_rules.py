"""Tie rules of the newest-response selections, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import re

from pacekeeper.operators import details as D
from pacekeeper.operators import listing as L
from pacekeeper.sources.recorded import RecordedListing

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)
T1 = dt.datetime(2026, 1, 1, 11, 0, 0)
DETAILS = "account_id string, activity_id bigint, status int, fetched_at timestamp, body string"
LISTING = "account_id string, page int, per_page int, status int, fetched_at timestamp, body string"


def test_latest_detail_ties(spark):
    # made up for the test: one activity fetched by three accounts at the same instant
    rows = [("b", 1, 200, T1, '{"id":1,"name":"z"}'), ("a", 1, 200, T1, '{"id":1,"name":"z"}'),
            ("c", 1, 200, T1, '{"id":1,"name":"a"}'), ("a", 1, 200, T0, '{"id":1,"name":"zz"}'),
            ("a", 1, 429, T1, '{"message":"Rate Limit Exceeded"}'), ("a", 1, 200, T1, '{"id":1,'),
            ("ab", 2, 200, T0, '{"id":2}'), ("a", 2, 200, T0, '{"id":2}'), ("aé", 2, 200, T0, '{"id":2}')]
    out = {r.activity_id: r for r in D.latest_detail_per_activity(spark.createDataFrame(rows, DETAILS)).collect()}
    assert (out[1].account_id, out[1].body, out[1].n_fetches) == ("a", '{"id":1,"name":"z"}', 4)
    assert (out[2].account_id, out[2].n_fetches) == ("a", 3)


def test_lookup_prefers_ok_then_larger_body(spark):
    # made up for the test: a throttled and a successful answer recorded at the same instant
    rows = [("a", 1, 429, T1, '{"message":"x"}'), ("a", 1, 200, T1, '{"id":1}'), ("a", 2, 404, T0, "nf")]
    ids = spark.createDataFrame([("a", 1, 0, 1), ("a", 1, 1, 1), ("a", 1, 2, 3)],
                                "account_id string, page int, pos int, activity_id bigint")
    got = sorted(tuple(r) for r in D.lookup_details(ids, spark.createDataFrame(rows, DETAILS)).collect())
    assert got == [("a", 1, 0, 1, 200, '{"id":1}'), ("a", 1, 1, 1, 200, '{"id":1}'), ("a", 1, 2, 3, None, None)]


def test_listing_selections(spark):
    # made up for the test: a 429 retried later, a duplicate landing, a cut-off body
    rows = [("a", 1, 10, 429, T0, '{"message":"Rate Limit Exceeded"}'), ("a", 1, 10, 200, T1, '[{"id":5},{"id":6}]'),
            ("a", 1, 10, 200, T1, '[{"id":5}]'), ("a", 2, 10, 200, T1, '[{"id":7}'), ("a", 3, 10, 500, T1, "")]
    df = spark.createDataFrame(rows, LISTING)
    usable = {(r.account_id, r.page): r.body for r in L.latest_usable_listing(df).collect()}
    assert usable == {("a", 1): '[{"id":5}]'}  # the larger text: "]" sorts after ","
    ids = sorted(tuple(r) for r in L.extract_activity_ids(df, 1).collect())
    assert ids == [("a", 1, 0, 5)]
    recorded = RecordedListing(df)
    answers = sorted(tuple(r)[:4] for r in recorded(spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 10), ("a", 9, 10)], "account_id string, page int, per_page int")).collect())
    assert answers == [("a", 1, 10, 200), ("a", 2, 10, 200), ("a", 9, 10, None)]


def test_review_sample_ignores_file_splits(spark, sf001):
    from pacekeeper.plans.quality import sample_documents_for_review

    def sample(split_bytes):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            return sorted((r.activity_id, r.fetched_at) for r in sample_documents_for_review(spark, sf001, fraction=0.2).collect())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)

    assert sample("128m") == sample("64k") != []


def test_last_of_a_repeated_key_counts(spark, tmp_path):
    from pacekeeper.plans.quality import extract_json_fields
    # Documents made up for the test.
    bodies = ['{"id":5,"id":"3","message":"a","message":"b"}', '{"id":9,"athlete":{"id":7},"athlete":3}']
    (spark.createDataFrame([("a", n, 200, b) for n, b in enumerate(bodies)], "account_id string, activity_id long, status int, body string")
     .selectExpr("*", "timestamp'2025-12-01 00:00:00' fetched_at").write.parquet(f"{tmp_path}/activity_details.parquet"))
    got = {r.activity_id: (r.doc_id, r.athlete_id, r.message) for r in extract_json_fields(spark, str(tmp_path)).collect()}
    assert got == {0: (None, None, "b"), 1: (9, None, None)}


def test_a_round_reads_only_the_pages_it_asks_for(spark, capsys):
    # made up for the test: so many accounts that their requests are not sent to all tasks
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recorded = RecordedListing(spark.createDataFrame([("a", page, 10, 200, T0, "[]") for page in range(1, 9)], LISTING))
        got = recorded(spark.createDataFrame([("a", 3, 10), ("b", 3, 10)], "account_id string, page int, per_page int"))
        got.explain()
        assert re.search(r"PartitionFilters: \[[^]]*\(page#\d+ = 3\)", capsys.readouterr().out)
        assert sorted((r.account_id, r.status) for r in got.collect()) == [("a", 200), ("b", None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
