"""The live load from token to table, with an in-process stand-in for the API."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from pacekeeper.plans.live import load_live_activities
from pacekeeper.schema import COLUMN_NAMES
from pacekeeper.sinks.parquet import read_partitioned
from pacekeeper.sources.api import RetryPolicy

BASE = "https://api.example.test"


def made_up_api(folder: str):
    """Accounts a1 (12 activities) and a2 (3); a3 is refused.  Activity 2003 fails until a file ``up`` exists.

    Each call leaves a file in ``folder``, which all Python workers share."""
    def serve(url, headers):
        account = headers["Authorization"].removeprefix("Bearer made-up-token-")
        with tempfile.NamedTemporaryFile("w", dir=folder, prefix="call-", delete=False) as f:
            f.write(f"{account} {url.removeprefix(BASE)}")
        if account == "a3":
            return 401, '{"message":"Authorization Error"}'
        if "?" in url:
            query = dict(p.split("=") for p in url.split("?")[1].split("&"))
            page, size = int(query["page"]), int(query["per_page"])
            ids = [1000 * int(account[1]) + i for i in range(1, {"a1": 13, "a2": 4}[account])]
            return 200, json.dumps([{"id": i} for i in ids[(page - 1) * size:page * size]])
        activity = int(url.rsplit("/", 1)[1])
        if activity == 2003 and not os.path.exists(os.path.join(folder, "up")):
            return 503, ""
        if activity == 1002:
            return 200, "[not a document"
        return 200, json.dumps({"id": activity, "name": f"Made-up ride {activity}", "start_date": "2024-05-01T06:00:00Z", "new_key": 1})

    return serve


def calls(folder: str) -> Counter:
    return Counter(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.startswith("call-"))


def test_from_token_to_table_and_rerun(spark):
    accounts = spark.createDataFrame([("a1",), ("a2",), ("a3",)], "account_id string")
    folder = tempfile.mkdtemp(prefix="pacekeeper-live-")
    served = os.path.join(folder, "served")
    os.mkdir(served)
    table, rejects = os.path.join(folder, "activities"), os.path.join(folder, "rejects")

    def load():
        outcomes = load_live_activities(
            accounts, BASE, lambda account: f"made-up-token-{account}", os.path.join(folder, "landing"), parquet_path=table,
            rejects_path=rejects, max_pages=None, round_limit=1, partitions=2, transport=made_up_api(served), policy=RetryPolicy(max_attempts=1, base_delay_s=0))
        return {r.activity_id: r.succeeded for r in outcomes.collect()}

    everything = [*range(1001, 1013), *range(2001, 2004)]
    assert load() == {i: i not in (1002, 2003) for i in everything}
    rows = read_partitioned(spark, table)
    assert set(rows.columns) == {*COLUMN_NAMES, "dt"}
    assert sorted((int(r.id), r.name) for r in rows.collect()) == [(i, f"Made-up ride {i}") for i in everything if i not in (1002, 2003)]
    assert rows.select("upload_ts").distinct().count() == 1
    refused = lambda: sorted((r.source, r.account_id, r.activity_id or 0, r.reason) for r in spark.read.parquet(rejects).collect())
    first = [("detail", "a1", 1002, "malformed"), ("detail", "a2", 2003, "status"), ("listing", "a3", 0, "status")]
    assert refused() == first

    before = calls(served)
    open(os.path.join(served, "up"), "w").close()
    assert load() == {i: i != 1002 for i in everything}
    assert [call.split("/")[-1] for call in (calls(served) - before).elements()] == ["2003"]
    assert sorted(int(r.id) for r in read_partitioned(spark, table).collect()) == [i for i in everything if i != 1002]
    assert refused() == first

    before = calls(served)
    load()
    assert calls(served) == before and read_partitioned(spark, table).count() == 14


def test_no_accounts_and_nothing_listed(spark):
    folder = tempfile.mkdtemp(prefix="pacekeeper-live-")
    table = os.path.join(folder, "activities")
    none = spark.createDataFrame([], "account_id string")
    assert load_live_activities(none, BASE, str, os.path.join(folder, "a"), parquet_path=table).isEmpty()
    one = spark.createDataFrame([("a1",)], "account_id string")
    assert load_live_activities(one, BASE, str, os.path.join(folder, "b"), parquet_path=table, transport=lambda url, headers: (200, "[]")).isEmpty()
    assert not os.path.exists(table)
