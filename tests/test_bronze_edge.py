"""Activity-table jobs on a small made-up table with odd rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pacekeeper.plans import bronze
from pacekeeper.schema import ACTIVITY_SCHEMA, COLUMN_NAMES

T1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def row(**values):
    return tuple(values.get(c) for c in COLUMN_NAMES)


@pytest.fixture(scope="module")
def tables_dir(spark):
    # made up for the test: repeated loads, an edit, odd ids, odd athlete text and dates
    ath = '{"id":7,"resource_state":1}'
    rows = [
        row(id="1", athlete=ath, name="a", start_date="2025-01-01T10:00:00Z", distance="1000.5", gear_id="g1",
            upload_ts=T1),
        row(id="1", athlete=ath, name="a", start_date="2025-01-01T10:00:00Z", distance="1000.5", gear_id="g1",
            upload_ts=T1),
        row(id="1", athlete=ath, name="b", start_date="2025-01-01T10:00:00Z", distance="2000", gear_id="g2",
            upload_ts=T2),
        row(id="2", athlete=ath, name="x", start_date="2025-01-03T10:00:00+01:00", distance="abc", upload_ts=T1),
        row(id="3", athlete='{"id":"7"}', name="y", start_date="2025-01-05T00:00:00Z", upload_ts=T1),
        row(id="x9", athlete=ath, name="z", start_date="2025-01-09T00:00:00Z", upload_ts=T1),
        row(id="10", athlete=ath, name="w", start_date=None, upload_ts=T1),
        row(upload_ts=T2),
    ]
    folder = tempfile.mkdtemp(prefix="pacekeeper-bronze-")
    spark.createDataFrame(rows, ACTIVITY_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "activity_detail_bronze.parquet"))
    return folder


def test_typed(spark, tables_dir):
    got = {r.activity_id: r for r in bronze.typed_activities(spark, tables_dir).collect()}
    assert set(got) == {1, 2, 3, 10}
    assert (got[1].distance_m, got[1].athlete_id) == (2000.0, 7)
    assert got[1].start_time.replace(tzinfo=dt.timezone.utc) == dt.datetime(2025, 1, 1, 10, tzinfo=dt.timezone.utc)
    assert got[2].start_time is None and got[2].distance_m is None
    assert got[3].athlete_id is None


def test_latest_activities_ranks(spark, tables_dir):
    got = [(r.rank, r.id, r.start_date) for r in
           bronze.latest_activities(spark, tables_dir, n=10).orderBy("rank").collect()]
    assert got == [(1, "x9", "2025-01-09T00:00:00Z"), (2, "2", "2025-01-03T10:00:00+01:00"),
                   (3, "1", "2025-01-01T10:00:00Z"), (4, "10", None)]


def test_gear_and_audit(spark, tables_dir):
    gear = {r.gear_id: (r.activities, r.distance_m) for r in bronze.gear_usage(spark, tables_dir).collect()}
    assert gear == {"g2": (1, 2000.0)}
    audit = {r.upload_ts.replace(tzinfo=dt.timezone.utc): tuple(r)[1:]
             for r in bronze.load_run_audit(spark, tables_dir).collect()}
    assert audit[T1] == (6, 0, 5, 1)
    assert audit[T2] == (2, 1, 1, 0)
