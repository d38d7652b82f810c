"""bronze_refetch_diff against a plain-Python diff of the same old and new rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pacekeeper.operators.details import latest_detail_per_activity
from pacekeeper.operators.parsing import documents_to_activities
from pacekeeper.plans import bronze
from pacekeeper.schema import PAYLOAD_COLUMNS
from tests.conftest import data_root


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_python_diff(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(tables_dir, "activity_detail_bronze.parquet")).to_pylist()

    def order(r):
        return (r["upload_ts"], r["name"] is not None, r["name"] or "")

    old = {}
    for r in rows:
        if r["id"] is None:
            continue
        if r["id"] not in old or order(r) > order(old[r["id"]]):
            old[r["id"]] = r
    latest = latest_detail_per_activity(spark.read.parquet(os.path.join(tables_dir, "activity_details.parquet")))
    new = {r["id"]: r.asDict() for r in documents_to_activities(
        latest.select(F.col("body").alias("value")), "value").collect() if r["id"] is not None}
    want = set()
    for i in set(old) & set(new):
        for c in PAYLOAD_COLUMNS:
            a, b = text(old[i][c]), text(new[i][c])
            if a != b:
                want.add((i, c, a, b))
    got = {tuple(r) for r in bronze.bronze_refetch_diff(spark, tables_dir).collect()}
    ties = {i for i in old if sum(1 for r in rows if r["id"] == i and order(r) == order(old[i])) > 1}
    assert {g for g in got if g[0] not in ties} == {w for w in want if w[0] not in ties}
    assert want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_batch_is_new_or_changed(spark, folder):
    from pacekeeper.plans import ingest
    tables_dir = os.path.join(data_root(), folder)
    loaded = {r["id"] for r in pq.read_table(os.path.join(tables_dir, "activity_detail_bronze.parquet"))
              .to_pylist() if r["id"] is not None}
    latest = latest_detail_per_activity(spark.read.parquet(os.path.join(tables_dir, "activity_details.parquet")))
    fetched = {r.id for r in documents_to_activities(latest.select(F.col("body").alias("value")), "value")
               .collect() if r.id is not None}
    changed = {r.id for r in bronze.bronze_refetch_diff(spark, tables_dir).select("id").distinct().collect()}
    batch = ingest.incremental_batch(spark, tables_dir)
    got = [r.id for r in batch.collect()]
    assert len(got) == len(set(got))
    assert set(got) == (fetched - loaded) | changed
    assert batch.columns == ingest.tables.bronze(spark, tables_dir).columns
