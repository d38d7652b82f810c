"""Fetch jobs against their SQL statements, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from pacekeeper.plans import fetch, expected_sql
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = ["extract_activity_ids", "build_requests", "fetch_activity_details", "missing_detail_ids",
        "refetch_requests", "fetch_with_retries", "scan_activity_pages", "fetch_all_listing_pages"]


WALK_SQL = """
WITH RECURSIVE chosen AS (
  SELECT account_id, page, status, body FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.account_id, l.page
                                   ORDER BY fetched_at DESC, status DESC, body DESC) AS rn
    FROM listing_pages l JOIN accounts a ON a.account_id = l.account_id
  ) WHERE rn = 1
), k AS (
  SELECT *, CASE WHEN arr THEN json_array_length(body) END AS len FROM (
    SELECT *, COALESCE(json_valid(body) AND json_type(try_cast(body AS JSON)) = 'ARRAY', false) AS arr FROM chosen)
), walk AS (
  SELECT account_id, page, status, body, arr, len FROM k WHERE page = 1
  UNION ALL
  SELECT k.account_id, k.page, k.status, k.body, k.arr, k.len
  FROM walk w JOIN k ON k.account_id = w.account_id AND k.page = w.page + 1
  WHERE w.status = 200 AND w.arr AND w.len >= {per_page} AND w.page < {max_pages}
)
SELECT account_id, page, status, body FROM walk
"""


@pytest.mark.parametrize("max_pages,per_page", [(3, 10), (50, 30)])
def test_scan_pages_deeper(spark, max_pages, per_page):
    tables_dir = os.path.join(data_root(), "odd")
    got = rows_of_spark(fetch.scan_activity_pages(spark, tables_dir, max_pages=max_pages, per_page=per_page))
    want = rows_of_duck(duck(tables_dir), WALK_SQL.format(max_pages=max_pages, per_page=per_page))
    assert_same_rows(got, want)
    assert max(r[1] for r in got) <= max_pages


def test_build_requests_with_more_pages(spark):
    tables_dir = os.path.join(data_root(), "odd")
    got = fetch.build_requests(spark, tables_dir, max_pages=3, per_page=30).collect()
    lists = [r for r in got if r.kind == "list"]
    details = [r for r in got if r.kind == "detail"]
    n_accounts = duck(tables_dir).execute("SELECT count(*) FROM accounts").fetchone()[0]
    assert len(lists) == 3 * n_accounts
    assert {r.path for r in lists if r.page == 2} == {"/api/v3/athlete/activities?page=2&per_page=30&order_by=start_date"}
    ids = {(r.account_id, r.activity_id) for r in fetch.extract_activity_ids(spark, tables_dir, 30).collect()
           if r.activity_id is not None}
    assert {(r.account_id, r.activity_id) for r in details} == ids and len(details) == len(ids)
    assert all(r.path == f"/api/v3/activities/{r.activity_id}" and r.page is None for r in details)
    assert not any("token" in r.path for r in got)
