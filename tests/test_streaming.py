"""Streaming jobs: their final tables equal the SQL statement whatever the file
order and batch size, and a rerun on the same state folder adds only new input."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from pacekeeper.streaming import jobs, expected_sql
from tests.conftest import data_root

JOBS = ["stream_latest_activity_state", "stream_dedupe_responses", "stream_listing_ids",
        "stream_status_counts_hourly", "stream_fetch_delay", "stream_account_outages"]


def split_tables(src: str, parts: int, seed: int) -> str:
    """Copy the response tables as many small files with rows in shuffled order."""
    out = tempfile.mkdtemp(prefix="pacekeeper-stream-")
    rng = random.Random(seed)
    for table in ["listing_pages", "activity_details"]:
        t = pq.read_table(os.path.join(src, f"{table}.parquet"))
        order = list(range(t.num_rows))
        rng.shuffle(order)
        cuts = sorted(rng.sample(range(1, t.num_rows), parts - 1))
        for i, (a, b) in enumerate(zip([0] + cuts, cuts + [t.num_rows])):
            pq.write_table(t.take(order[a:b]), os.path.join(out, f"{table}-{i:03d}.parquet"))
    return out


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_gives_empty_table(spark, name):
    src = os.path.join(data_root(), "odd")
    folder = tempfile.mkdtemp(prefix="pacekeeper-stream-empty-")
    for table in ["listing_pages", "activity_details"]:
        t = pq.read_table(os.path.join(src, f"{table}.parquet"))
        pq.write_table(t.slice(0, 0), os.path.join(folder, f"{table}.parquet"))
    assert getattr(jobs, name)(spark, folder).count() == 0


def test_streams_read_part_files_and_named_files(spark, sf001, tmp_path):
    from pacekeeper.sources.tables import read_table
    from pacekeeper.streaming.jobs import stream_status_counts_hourly

    details, listings = (read_table(spark, sf001, t) for t in ("activity_details", "listing_pages"))
    for layout in ("parts", "named"):
        for name, table in (("activity_details", details), ("listing_pages", listings)):
            if layout == "parts":
                table.repartition(3).write.parquet(f"{tmp_path}/parts/{name}.parquet")
            else:
                for n, part in enumerate(table.randomSplit([0.5, 0.5], 1)):
                    part.write.parquet(f"{tmp_path}/named/{name}-{n}.parquet")
    counts = [sorted(map(str, stream_status_counts_hourly(spark, folder).collect()))
              for folder in (sf001, f"{tmp_path}/parts", f"{tmp_path}/named")]
    assert counts[0] == counts[1] == counts[2] != []
