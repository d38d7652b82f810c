"""The load: which responses load, one load time per run, sinks, repeated loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pacekeeper.plans import ingest
from pacekeeper.schema import COLUMN_NAMES
from tests.conftest import data_root
from tests.helpers import duck

LOAD_TS = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
DETAILS = "account_id string, activity_id bigint, status int, fetched_at timestamp, body string"


def made_up_details(spark):
    # Made up for the test: a good body, an API error, a cut-off body, an HTML page, no body.
    t = dt.datetime(2026, 1, 1)
    rows = [("a", 1, 200, t, '{"id":1,"name":"ok"}'),
            ("a", 2, 429, t, '{"message":"Rate Limit Exceeded","errors":[]}'),
            ("a", 3, 200, t, '{"id":3,'),
            ("a", 4, 502, t, "<html>bad gateway</html>"),
            ("a", 5, 200, t, None),
            ("a", 1, 200, t, '{"id":1,"name":"ok"}')]
    return spark.createDataFrame(rows, DETAILS)


def test_on_error_modes(spark):
    det = made_up_details(spark)
    rejected = ingest.activity_batch(det, LOAD_TS, "reject").collect()
    assert sorted(r.id for r in rejected) == ["1", "1"]
    kept = ingest.activity_batch(det, LOAD_TS, "keep").collect()
    assert len(kept) == 3 and sum(r.id is None for r in kept) == 1
    with pytest.raises(Exception, match="unusable detail response"):
        ingest.activity_batch(det, LOAD_TS, "fail").collect()
    with pytest.raises(ValueError):
        ingest.activity_batch(det, LOAD_TS, "ignore")


def test_batch_matches_usable_count_and_shape(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    batch = ingest.ingest_activities(spark, tables_dir, LOAD_TS)
    assert batch.columns == COLUMN_NAMES
    want = duck(tables_dir).execute(
        "SELECT count(*) FROM activity_details WHERE status = 200 AND json_valid(body) "
        "AND json_type(try_cast(body AS JSON)) = 'OBJECT'").fetchone()[0]
    assert batch.count() == want
    assert batch.select(F.countDistinct("upload_ts")).first()[0] == 1


def test_two_loads_double_the_rows(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="pacekeeper-load-")
    ingest.load_activities(spark, tables_dir, parquet_path=f"{out}/activities", rejects_path=f"{out}/rejects")
    ingest.load_activities(spark, tables_dir, parquet_path=f"{out}/activities", rejects_path=f"{out}/rejects")
    n = ingest.ingest_activities(spark, tables_dir).count()
    loaded = spark.read.parquet(f"{out}/activities")
    assert loaded.count() == 2 * n
    assert loaded.select("upload_ts").distinct().count() == 2
    assert spark.read.parquet(f"{out}/rejects").count() % 2 == 0


def test_preview_and_union(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    assert ingest.preview(spark, tables_dir).count() == 20
    old = spark.read.parquet(os.path.join(tables_dir, "activity_detail_bronze.parquet")).count()
    new = ingest.ingest_activities(spark, tables_dir).count()
    assert ingest.union_batches(spark, tables_dir).count() == old + new


def test_strict_validation_fails_on_the_first_invalid_body(spark):
    from pacekeeper.operators.validation import mark_valid_json
    good = made_up_details(spark).where("activity_id = 1")
    assert all(r.is_valid for r in mark_valid_json(good, strict=True).collect())
    with pytest.raises(Exception, match="not a well-formed JSON object"):
        mark_valid_json(made_up_details(spark), strict=True).collect()
    marked = {r.activity_id: r.is_valid for r in mark_valid_json(made_up_details(spark)).collect()}
    assert marked == {1: True, 2: True, 3: False, 4: False, 5: False}
