"""Sinks: partitioned Parquet appends and pruning, JSON Lines round trip."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from pacekeeper.operators.parsing import documents_to_activities
from pacekeeper.plans.layout import partition_row_counts_at
from pacekeeper.schema import mysql_create_table
from pacekeeper.sinks.files import write_json_lines
from pacekeeper.sinks.jdbc import append_jdbc, connection_properties, open_connection, run_statement
from pacekeeper.sinks.parquet import append_parquet_partitioned, read_partitioned
from pacekeeper.sources.json_documents import documents_from_rows, scan_json_documents

LOAD_TS = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def batch(spark):
    docs = ['{"id":1,"start_date":"2025-01-02T00:03:17Z"}', '{"id":2,"start_date":"2025-01-02T23:59:59Z"}',
            '{"id":3,"start_date":"2025-01-03T00:00:00Z"}', '{"id":4,"start_date":"not a date"}', '{"id":5}']
    return documents_to_activities(documents_from_rows(spark, docs), "value", LOAD_TS)


def test_append_twice_doubles_rows_and_prunes(spark):
    path = tempfile.mkdtemp(prefix="pacekeeper-dt-") + "/activities"
    append_parquet_partitioned(batch(spark), path)
    append_parquet_partitioned(batch(spark), path)
    counts = {r.dt: r.rows for r in partition_row_counts_at(spark, path).collect()}
    assert counts == {dt.date(2025, 1, 2): 4, dt.date(2025, 1, 3): 2, None: 4}
    pruned = read_partitioned(spark, path).where(F.col("dt") == F.lit(dt.date(2025, 1, 3)))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        pruned.explain(mode="formatted")
    plan = out.getvalue()
    assert "PartitionFilters" in plan and "2025-01-03" in plan
    assert sorted(r.id for r in pruned.collect()) == ["3", "3"]


def test_json_lines_round_trip(spark):
    # made-up documents for the test, including an empty line and a carriage return inside a line
    lines = ['{"id":1, "name":"a"}', "", '{"id":2,"name":"café ☕"}', '{"id":3}\r', "  ", '{"n":1e3}']
    path = tempfile.mkdtemp(prefix="pacekeeper-jsonl-") + "/docs"
    write_json_lines(documents_from_rows(spark, lines), path)
    back = scan_json_documents(spark, path)
    assert back.schema.simpleString() == "struct<value:string>"
    assert sorted(r.value for r in back.collect()) == sorted(lines)


def test_table_statement_runs_and_connection_closes():
    connection = MagicMock()
    run_statement(connection, mysql_create_table("activities"))
    sql = connection.createStatement.return_value.execute.call_args.args[0]
    assert sql.startswith("CREATE TABLE IF NOT EXISTS `activities`") and "`upload_ts` TIMESTAMP" in sql
    connection.close.assert_called_once()
    broken = MagicMock()
    broken.createStatement.return_value.execute.side_effect = RuntimeError("no rights")
    with pytest.raises(RuntimeError):
        run_statement(broken, sql)
    broken.close.assert_called_once()


def test_named_driver_is_loaded_before_connecting():
    jvm, properties = MagicMock(), connection_properties("reader", "made-up", "com.example.Driver")
    load = jvm.java.lang.Thread.currentThread.return_value.getContextClassLoader.return_value.loadClass
    connect = load.return_value.newInstance.return_value.connect
    assert open_connection(jvm, "jdbc:mysql://db/x", properties) is connect.return_value
    load.assert_called_once_with("com.example.Driver")
    jvm.java.sql.DriverManager.getConnection.assert_not_called()
    connect.return_value = None
    with pytest.raises(ValueError):
        open_connection(jvm, "jdbc:other://db/x", properties)
    assert open_connection(jvm, "jdbc:mysql://db/x", {"user": "reader"}) is jvm.java.sql.DriverManager.getConnection.return_value


def test_append_caps_connections_and_batches():
    rows = MagicMock()
    append_jdbc(rows, "jdbc:mysql://db/x", {"user": "reader"}, "activities", batch_size=50, num_partitions=3)
    rows.repartition.assert_called_once_with(3)
    writer = rows.repartition.return_value.write.mode
    writer.assert_called_once_with("append")
    first = writer.return_value.option
    first.assert_called_once_with("batchsize", "50")
    first.return_value.option.assert_called_once_with("numPartitions", "3")
    first.return_value.option.return_value.jdbc.assert_called_once_with("jdbc:mysql://db/x", "activities", properties={"user": "reader"})
