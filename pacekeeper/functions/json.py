"""JSON checks and field reads as Spark column expressions (all JVM-side).

Strictness matters: a response that is not well-formed JSON must be refused,
not half-parsed.  ``try_parse_json`` is strict about the grammar (quotes,
literals, numbers, escapes, control characters) but stops reading after the
first complete value.  Trailing text is caught by one parse of the body inside an
array, followed by a mark that no body can know:

    [ body ,"<mark>"]

The second element is the mark only if the body is one complete JSON value: text
after it either breaks the array, ends it early or puts another element there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacekeeper.session import ensure_json_settings

#: Ends every checked body; new in each process, so that no response can hold it.
_MARK = uuid.uuid4().hex
_LEADING_WS = "^[ \\t\\n\\r]*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed_json(body: str | Column) -> Column:
    """True when ``body`` is one complete RFC 8259 JSON text; false otherwise, never null.

    The parse is referenced once, so a filter on it (where Spark shares no common
    subexpressions) reads each body once.  Needs
    ``pacekeeper.session.ensure_json_settings`` so repeated keys are accepted."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(f',"{_MARK}"]')))
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == _MARK, F.lit(False))


def json_top_level(body: str | Column) -> Column:
    """``'object'``, ``'array'`` or ``'scalar'`` for well-formed JSON, null otherwise."""
    b = _col(body)
    kind = (F.when(b.rlike(_LEADING_WS + "\\{"), F.lit("object"))
            .when(b.rlike(_LEADING_WS + "\\["), F.lit("array"))
            .otherwise(F.lit("scalar")))
    return F.when(is_well_formed_json(b), kind)


def is_json_object(body: str | Column) -> Column:
    """True when ``body`` is well-formed JSON whose top level is an object; never null."""
    b = _col(body)
    return F.coalesce(b.rlike(_LEADING_WS + "\\{") & is_well_formed_json(b), F.lit(False))


def is_json_array(body: str | Column) -> Column:
    """True when ``body`` is well-formed JSON whose top level is an array; never null."""
    b = _col(body)
    return F.coalesce(b.rlike(_LEADING_WS + "\\[") & is_well_formed_json(b), F.lit(False))


# Column with the body's JSON top level, written when a response is landed, so
# later jobs read the verdict instead of parsing every body again.
LANDED_KIND = "body_kind"


def body_kind(df, body: str = "body") -> Column:
    """The body's JSON top level (``'object'``, ``'array'``, ``'scalar'``; null when
    not well-formed): the landed ``body_kind`` column when ``df`` has one, else
    computed from the text now."""
    if LANDED_KIND in df.columns:
        return F.col(LANDED_KIND)
    ensure_json_settings(df.sparkSession)
    return json_top_level(body)


def usable_response(df, expected: str, status: str = "status", body: str = "body") -> Column:
    """HTTP 200 and a body whose top level is ``expected`` (``'object'`` for details,
    ``'array'`` for listings); never null."""
    return (F.coalesce(F.col(status) == 200, F.lit(False))
            & F.coalesce(body_kind(df, body) == F.lit(expected), F.lit(False)))


def with_body_kind(df, body: str = "body"):
    """``df`` with the ``body_kind`` column, for landing responses once with their verdict."""
    return df if LANDED_KIND in df.columns else df.withColumn(LANDED_KIND, json_top_level(body))


def is_usable_detail(status: str | Column, body: str | Column) -> Column:
    """A detail response the load accepts: HTTP 200 and one well-formed JSON object."""
    return F.coalesce(_col(status) == 200, F.lit(False)) & is_json_object(body)


def is_usable_listing(status: str | Column, body: str | Column) -> Column:
    """A listing response the load accepts: HTTP 200 and one well-formed JSON array."""
    return F.coalesce(_col(status) == 200, F.lit(False)) & is_json_array(body)


def code_point_length(body: str | Column) -> Column:
    """Number of Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(_col(body))


# --- typed reads through Spark's VARIANT type ------------------------------------
#
# ``from_json`` with an ``array<struct<...>>`` schema nulls the whole array when
# one element is not an object, and its string fields accept numbers.  Reading
# through VARIANT keeps each element on its own and checks each leaf's JSON type.

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_variant(body: str | Column) -> Column:
    """The body as VARIANT, or null when it is not valid JSON (repeated keys: last wins)."""
    return F.try_parse_json(_col(body))


def variant_path(v: Column, path: str) -> Column:
    """The value at a JSON path as VARIANT; null when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def variant_elements(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def variant_integer(v: Column, path: str = "$", sql_type: str = "bigint") -> Column:
    """An integer leaf as ``sql_type``: null unless the JSON value is an integer that fits."""
    x = variant_path(v, path)
    return F.when(_kind(x).isin(_INTEGER_TYPES), F.try_variant_get(x, "$", sql_type))


def variant_double(v: Column, path: str = "$") -> Column:
    """A numeric leaf as double; null for strings, booleans, objects and arrays."""
    x = variant_path(v, path)
    k = _kind(x)
    return F.when(k.isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | k.startswith("DECIMAL"),
                  F.try_variant_get(x, "$", "double"))


def variant_string(v: Column, path: str = "$") -> Column:
    """A string leaf, unescaped; null unless the JSON value is a string."""
    x = variant_path(v, path)
    return F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def variant_is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.coalesce(_kind(variant_path(v, path)).startswith("OBJECT"), F.lit(False))
