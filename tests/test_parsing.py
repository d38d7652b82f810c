"""Parse, flatten, stamp, union and preview of activity documents."""

from __future__ import annotations

import datetime as dt


from pacekeeper.operators.parsing import (documents_to_activities, flatten_struct, parse_activities, preview,
                                          stamp_load_time, union_batches)
from pacekeeper.schema import (ACTIVITY_SCHEMA, BOOLEAN_COLUMNS, COLUMN_NAMES, STRING_COLUMNS,
                               empty_activity_table, mysql_column_types, mysql_create_table)
from pacekeeper.sources.json_documents import documents_from_rows

LOAD_TS = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def parsed(spark, docs):
    return documents_to_activities(documents_from_rows(spark, docs), "value", LOAD_TS).collect()


def test_schema_shape():
    assert len(COLUMN_NAMES) == 64 and len(BOOLEAN_COLUMNS) == 12 and len(STRING_COLUMNS) == 50
    assert COLUMN_NAMES[0] == "resource_state" and COLUMN_NAMES[-1] == "upload_ts"


def test_parse_rules(spark):
    # Made up for the test, including an API error object and cut-off documents.
    docs = [
        '{"resource_state":3,"id":9007199254740993,"athlete":{"id": 7, "x":[1.50, 2]},"distance":1000.0,'
        '"pr_count":2,"calories":1e3}',
        '{"id":1,"pr_count":0,"calories":5.10}',
        '{"id":2,"pr_count":true,"extra":1,"upload_ts":"2020-01-01T00:00:00Z"}',
        '{"id":3,"pr_count":"true","resource_state":"3"}',
        '{"id":9,"athlete":null,"distance":"","calories":[]}',
        '{"id":7,"id":8}',
        '{"ID":6}',
        '{"message":"Rate Limit Exceeded","errors":[{"code":"exceeded"}]}',
        '{"id":4,"distance":',
        '[{"id":5}]',
        'null',
        '',
    ]
    rows = parsed(spark, docs)
    assert [len(r) for r in rows] == [64] * len(docs)
    r0, r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, r11 = rows
    assert (r0.resource_state, r0.id, r0.athlete, r0.distance, r0.calories, r0.pr_count) == \
        (3, "9007199254740993", '{"id":7,"x":[1.5,2]}', "1000.0", "1000.0", None)
    assert (r1.id, r1.calories) == ("1", "5.1")
    assert (r2.id, r2.pr_count) == ("2", True)
    assert (r3.id, r3.pr_count, r3.resource_state) == ("3", None, None)
    assert (r4.id, r4.athlete, r4.distance, r4.calories) == ("9", None, "", "[]")
    assert r5.id == "8"
    for r in (r6, r7, r8, r9, r10, r11):
        assert all(r[c] is None for c in COLUMN_NAMES[:-1])
    for r in rows:
        assert r.upload_ts.replace(tzinfo=dt.timezone.utc) == LOAD_TS


def test_repeated_key_keeps_last_value_of_the_right_type(spark):
    a, b, c = parsed(spark, ['{"commute":false,"name":"x","commute":"yes"}', '{"commute":"yes","commute":true}',
                             '{"commute":true,"commute":null,"name":"y"}'])
    assert (a.commute, a.name) == (False, "x")
    assert b.commute is True
    assert (c.commute, c.name) == (None, "y")


def test_flatten_keeps_schema_order(spark):
    df = documents_to_activities(documents_from_rows(spark, ['{"id":1}']), "value", LOAD_TS)
    assert df.schema.names == COLUMN_NAMES
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in ACTIVITY_SCHEMA.fields]


def test_default_stamp_is_one_instant(spark):
    df = stamp_load_time(flatten_struct(parse_activities(documents_from_rows(spark, ['{"id":1}'] * 50))))
    stamps = {r.upload_ts for r in df.collect()}
    assert len(stamps) == 1 and None not in stamps


def test_union_batches_keeps_duplicates(spark):
    a = documents_to_activities(documents_from_rows(spark, ['{"id":1}', '{"id":2}']), "value", LOAD_TS)
    b = documents_to_activities(documents_from_rows(spark, ['{"id":2}', '{"id":3}']), "value", LOAD_TS)
    out = union_batches(spark, [a, b.select(*reversed(b.columns))])
    assert out.schema.names == COLUMN_NAMES
    assert sorted(r.id for r in out.collect()) == ["1", "2", "2", "3"]
    assert empty_activity_table(spark).count() == 0


def test_preview_truncates_like_show(spark):
    long_name = "x" * 30
    df = documents_to_activities(documents_from_rows(spark, [f'{{"id":{i},"name":"{long_name}"}}'
                                                             for i in range(30)]), "value", LOAD_TS)
    rows = preview(df, ["id"], n=20).collect()
    assert len(rows) == 20
    assert all(r.name == "x" * 17 + "..." for r in rows)
    assert rows[0].id == "0"


def test_mysql_ddl():
    types = mysql_column_types()
    assert types[0] == (1, "resource_state", "INT") and types[-1] == (64, "upload_ts", "TIMESTAMP")
    assert sum(1 for _, _, t in types if t == "BOOLEAN") == 12
    assert sum(1 for _, _, t in types if t == "TEXT") == 50
    ddl = mysql_create_table()
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS `activity_detail_bronze`")
    assert "`private` BOOLEAN NULL" in ddl and "`type` TEXT NULL" in ddl and "`map` TEXT NULL" in ddl
    assert "PRIMARY KEY" not in ddl and "NOT NULL" not in ddl
    assert "MEDIUMTEXT" in mysql_create_table(text_type="MEDIUMTEXT")


def test_schema_override_reads_pr_count_as_count(spark):
    from pyspark.sql import types as T
    from pacekeeper.schema import schema_with_overrides
    schema = schema_with_overrides({"pr_count": T.IntegerType()})
    rows = documents_to_activities(documents_from_rows(spark, ['{"id":1,"pr_count":2}', '{"id":2,"pr_count":true}']),
                                   "value", LOAD_TS, schema=schema).collect()
    assert [r.pr_count for r in rows] == [2, None]
    assert [f.name for f in schema.fields] == COLUMN_NAMES

