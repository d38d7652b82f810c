"""Versions of activities against a plain walk through all fetches."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest

from pacekeeper.operators.history import SHOWN, activity_versions, as_of

START = datetime(2024, 5, 1, 22, tzinfo=timezone.utc)


def fetch(hours, name, activity=1, status=200, **more):
    return "a", activity, status, START + timedelta(hours=hours), json.dumps({"id": activity, "name": name, **more})


def test_a_version_that_returns_is_new(spark):
    rows = [fetch(0, "Run"), fetch(1, "Run"), fetch(3, "Long run"), fetch(4, "Long run"), fetch(30, "Run"), fetch(5, "Broken", status=500),
            fetch(30, "Run", kudos_count=5), fetch(6, "Ride", 2), fetch(7, "Ride", 2, unknown_key=1), fetch(8, "Lost", None)]
    versions = activity_versions(spark.createDataFrame(rows, "account_id string, activity_id long, status int, fetched_at timestamp, body string"))
    hours = lambda c: f"(unix_seconds({c}) - {int(START.timestamp())}) / 3600"
    got = sorted(tuple(r) for r in versions.selectExpr("activity_id", "version", hours("valid_from"), f"coalesce({hours('valid_to')}, -1)", "name").collect())
    assert got == [(1, 1, 0, 3, "Run"), (1, 2, 3, 30, "Long run"), (1, 3, 30, -1, "Run"), (2, 1, 6, -1, "Ride")]
    names = lambda hour: {r.activity_id: r.name for r in as_of(versions, START + timedelta(hours=hour)).collect()}
    assert (names(-1), names(2), names(3), names(40)) == ({}, {1: "Run"}, {1: "Long run"}, {1: "Run", 2: "Ride"})
    assert versions.columns[4:] == list(SHOWN)
