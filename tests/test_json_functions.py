"""Strict JSON checks and typed VARIANT reads, against Python's strict parser."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pacekeeper.functions.json import (is_json_array, is_json_object, is_well_formed_json, json_top_level,
                                       parse_variant, variant_double, variant_integer, variant_string)
from pacekeeper.session import ensure_json_settings

# Made up for the test: well-formed and deliberately broken JSON texts.
BODIES = [
    '{"a":1}', ' {"a":1} ', '{"a":1}\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1}]', '{"a":1},0]',
    '{"a":1},0]x', "{'a':1}", '{"a":NaN}', '{"a":Infinity}', '{"a":01}', '{"a":"x\ty"}', '{"a":1,}',
    '{"a":[1,2,]}', '{"a":1 /*c*/}', '{"a":1,"a":2}', '[1,2]', '[]', '3', '"s"', 'null', 'true', '', ' ',
    '{"a":', '<html><body>bad gateway</body></html>', '﻿{"a":1}', '{"a":1}\xa0', '\x0c{"a":1}',
    '{"a":-}', '{"a":1.}', '{"a":.5}', '{"a":+1}', '{a:1}', '{"a":"\\x"}', '{"a":"\\u00e9"}', '{"a":tru}',
    '{"a":1e400}', '{"a":123456789012345678901234567890}', '{"k":"}\\"]"}', '[{"id":1}] ',
    '{"nested":{"a":[{"b":null}]}}', '\t\r\n{"a":1}\t\r\n',
]


def python_kind(text):
    """Expected kind from Python's strict parser, NaN and Infinity refused."""
    if text is None:
        return None

    def refuse(_):
        raise ValueError("not JSON")

    try:
        v = json.loads(text, parse_constant=refuse)
    except ValueError:
        return None
    return "object" if isinstance(v, dict) else "array" if isinstance(v, list) else "scalar"


@pytest.fixture(scope="module")
def checked(spark):
    ensure_json_settings(spark)
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)] + [(len(BODIES), None)], "i int, b string")
    rows = df.select("i", "b", is_well_formed_json("b").alias("ok"), json_top_level("b").alias("kind"),
                     is_json_object("b").alias("obj"), is_json_array("b").alias("arr")).collect()
    return {r.i: r for r in rows}


def test_matches_python_strict_parser(checked):
    for r in checked.values():
        want = python_kind(r.b)
        assert r.ok == (want is not None), r.b
        assert r.kind == want, r.b
        assert r.obj == (want == "object"), r.b
        assert r.arr == (want == "array"), r.b


def test_never_null(checked):
    assert all(r.ok is not None and r.obj is not None and r.arr is not None for r in checked.values())


def test_typed_variant_reads(spark):
    ensure_json_settings(spark)
    doc = ('{"i":9007199254740993,"big":9223372036854775808,"neg":-5,"f":1.50,"e":1e3,"s":"3","b":true,'
           '"n":null,"o":{"x":1},"dup":1,"dup":2}')
    v = parse_variant(F.lit(doc))
    r = spark.range(1).select(
        variant_integer(v, "$.i").alias("i"), variant_integer(v, "$.big").alias("big"),
        variant_integer(v, "$.neg", "int").alias("neg"), variant_integer(v, "$.f").alias("f_as_int"),
        variant_integer(v, "$.s").alias("s_as_int"), variant_double(v, "$.f").alias("f"),
        variant_double(v, "$.e").alias("e"), variant_double(v, "$.s").alias("s_as_double"),
        variant_string(v, "$.s").alias("s"), variant_string(v, "$.i").alias("i_as_string"),
        variant_integer(v, "$.n").alias("n"), variant_integer(v, "$.missing").alias("missing"),
        variant_string(v, "$.o").alias("o_as_string"), variant_integer(v, "$.dup").alias("dup")).first()
    assert r.i == 9007199254740993 and r.big is None and r.neg == -5
    assert r.f_as_int is None and r.s_as_int is None
    assert r.f == 1.5 and r.e == 1000.0 and r.s_as_double is None
    assert r.s == "3" and r.i_as_string is None and r.o_as_string is None
    assert r.n is None and r.missing is None and r.dup == 2


def test_landed_verdict_is_read_instead_of_the_text(spark):
    from pacekeeper.functions.json import body_kind, usable_response, with_body_kind
    df = spark.createDataFrame([(200, '{"a":1}'), (200, "[1]"), (200, "{"), (500, "{}")], "status int, body string")
    landed = with_body_kind(df)
    assert [r.body_kind for r in landed.collect()] == ["object", "array", None, "object"]
    assert [r.u for r in landed.select(usable_response(landed, "object").alias("u")).collect()] == \
        [True, False, False, False]
    # a landed verdict wins over the text: the column is read, the body is not parsed again
    forced = landed.withColumn("body_kind", F.lit(None).cast("string"))
    assert [r.k for r in forced.select(body_kind(forced).alias("k")).collect()] == [None] * 4
