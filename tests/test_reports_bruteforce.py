"""Detail reports without a SQL statement, against brute force in plain Python."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest

from pacekeeper.plans import quality
from pacekeeper.schema import PAYLOAD_COLUMNS
from tests.conftest import data_root
from tests.plain_parse import parse_record, strict_object


def usable_rows(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "activity_details.parquet")).to_pylist()
    for r in t:
        pairs = strict_object(r["body"]) if r["status"] == 200 else None
        if pairs is not None:
            yield r, pairs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edited_activities(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    versions, times = collections.defaultdict(set), collections.defaultdict(list)
    for r, pairs in usable_rows(tables_dir):
        versions[r["activity_id"]].add(parse_record(pairs)[0])
        times[r["activity_id"]].append(r["fetched_at"])
    want = {a: (len(v), min(times[a]), max(times[a])) for a, v in versions.items() if len(v) >= 2}
    got = {r.activity_id: (r.versions, r.first_fetched_at, r.last_fetched_at)
           for r in quality.edited_activities(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for a, (n, first, last) in want.items():
        g = got[a]
        assert g[0] == n
        assert g[1].replace(tzinfo=first.tzinfo) == first and g[2].replace(tzinfo=last.tzinfo) == last


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_type_mismatch_report(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    want = collections.Counter()
    for _, pairs in usable_rows(tables_dir):
        parsed, last = parse_record(pairs)
        for c, v in zip(PAYLOAD_COLUMNS, parsed):
            if last.get(c) is not None and v is None:
                want[c] += 1
    got = {r.column_name: r.mismatches for r in quality.type_mismatch_report(spark, tables_dir).collect()}
    assert got == dict(want) and got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_reports_within_bounds(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(tables_dir, "activity_details.parquet")).to_pylist()
    n = len(rows)
    per_account = collections.Counter(r["account_id"] for r in rows)
    heavy = {r.account_id: r.est_rows for r in quality.approx_heavy_accounts(spark, tables_dir).collect()}
    for acc, c in per_account.items():
        if c >= 0.05 * n:
            assert acc in heavy
        if c < 0.04 * n:
            assert acc not in heavy
    for acc, est in heavy.items():
        assert abs(est - per_account[acc]) <= 0.005 * n

    sizes = collections.defaultdict(list)
    for r in rows:
        if r["body"] is not None:
            sizes[r["status"]].append(len(r["body"]))
    got = {r.status: r for r in quality.approx_body_size_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(sizes)
    for status, vals in sizes.items():
        vals.sort()
        g = got[status]
        assert g.n == len(vals)
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i for i, x in enumerate(vals, start=1) if x == v]
            assert ranks, (status, q, v)
            exact = q * len(vals)
            assert min(abs(k - exact) for k in ranks) <= max(1.0, 0.01 * len(vals))

    per_day = collections.defaultdict(set)
    for r, _ in usable_rows(tables_dir):
        per_day[r["fetched_at"].date()].add(r["activity_id"])
    est = {r.day: r.est_activities for r in quality.approx_distinct_activities_per_day(spark, tables_dir).collect()}
    assert set(est) == set(per_day)
    for day, ids in per_day.items():
        if len(ids) < 100:
            assert est[day] == len(ids)
        else:
            assert abs(est[day] - len(ids)) <= 0.05 * len(ids)


def test_sample_is_reproducible_and_usable(spark):
    tables_dir = os.path.join(data_root(), "sf0.1")
    a = quality.sample_documents_for_review(spark, tables_dir, fraction=0.1, seed=11).collect()
    b = quality.sample_documents_for_review(spark, tables_dir, fraction=0.1, seed=11).collect()
    c = quality.sample_documents_for_review(spark, tables_dir, fraction=0.1, seed=12).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and sorted(map(tuple, a)) != sorted(map(tuple, c))
    usable = sum(1 for _ in usable_rows(tables_dir))
    assert abs(len(a) - 0.1 * usable) < 5 * (0.1 * 0.9 * usable) ** 0.5
    assert all(r.status == 200 and strict_object(r.body) is not None for r in a)


def test_distance_quartiles_within_rank_bound(spark):
    import duckdb

    from pacekeeper.plans import bronze
    from pacekeeper.plans import expected_sql
    tables_dir = os.path.join(data_root(), "sf0.1")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW activity_detail_bronze AS SELECT * FROM "
                f"read_parquet('{os.path.join(tables_dir, 'activity_detail_bronze.parquet')}')")
    typed = con.execute(expected_sql("typed_activities")).fetchall()
    by_sport = collections.defaultdict(list)
    for r in typed:
        if r[5] is not None:
            by_sport[r[4]].append(r[5])
    got = {r.sport_type: r for r in bronze.approx_distance_quantiles_per_sport(spark, tables_dir).collect()}
    assert set(got) == set(by_sport)
    for sport, vals in by_sport.items():
        vals.sort()
        g = got[sport]
        assert g.n == len(vals)
        for q, v in ((0.25, g.q25), (0.5, g.q50), (0.75, g.q75)):
            ranks = [i for i, x in enumerate(vals, start=1) if x == v]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= max(1.0, 0.01 * len(vals))
