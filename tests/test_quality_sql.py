"""Detail-response jobs against their SQL statements, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from pacekeeper.plans import quality, expected_sql
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = {
    "validate_json": quality.validate_json,
    "extract_json_fields": quality.extract_json_fields,
    "quarantine_rejects": quality.quarantine_rejects,
    "latest_detail_per_activity": quality.latest_detail_per_activity,
    "account_fetch_health": quality.account_fetch_health,
    "duplicate_responses": quality.duplicate_responses,
    "unknown_key_report": quality.unknown_key_report,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    from tests.conftest import data_root
    import os
    tables_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(JOBS[name](spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), expected_sql(name))
    assert_same_rows(got, want)
