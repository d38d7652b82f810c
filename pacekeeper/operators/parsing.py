"""Parse, flatten, stamp and union activity documents.

Parsing is ``from_json`` with the fixed schema and no options: unknown keys and
keys in the wrong case are dropped, a repeated key keeps its last value, nested
objects and arrays become compact JSON text, and a value of the wrong type nulls
only its own field.  Passing no options also lets Catalyst prune the parse to the
fields a query uses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekeeper.schema import ACTIVITY_SCHEMA, LOAD_TIME_COLUMN, empty_activity_table


def payload_schema(schema: T.StructType = ACTIVITY_SCHEMA) -> T.StructType:
    """The fields read from a document: every column but the load time."""
    return T.StructType([f for f in schema.fields if f.name != LOAD_TIME_COLUMN])


def parse_document(body: str | Column, schema: T.StructType = ACTIVITY_SCHEMA) -> Column:
    """A document column parsed into the payload struct (null for empty or null text)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, payload_schema(schema))


def parse_activities(df: DataFrame, column: str = "value",
                     schema: T.StructType = ACTIVITY_SCHEMA) -> DataFrame:
    """Replace the JSON text in ``column`` by the parsed activity struct."""
    return df.withColumn(column, parse_document(column, schema))


def flatten_struct(df: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Promote the struct's fields to columns, one level deep, in schema order.

    ``keep`` names other columns to carry in front (for example request keys)."""
    return df.select(*(keep or []), f"{column}.*")


def stamp_load_time(df: DataFrame, load_ts=None) -> DataFrame:
    """Set ``upload_ts`` on every row, overwriting any value from the payload.

    With ``load_ts`` given (a ``datetime`` or a timestamp Column) the whole run
    shares it; otherwise ``current_timestamp()``, which is fixed per action."""
    ts = F.current_timestamp() if load_ts is None else (
        load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp"))
    return df.withColumn(LOAD_TIME_COLUMN, ts)


def documents_to_activities(df: DataFrame, column: str = "value", load_ts=None,
                            schema: T.StructType = ACTIVITY_SCHEMA,
                            keep: list[str] | None = None) -> DataFrame:
    """The whole per-document transform: parse, flatten, stamp; 64 columns in table order."""
    flat = flatten_struct(parse_activities(df, column, schema), column, keep)
    return stamp_load_time(flat, load_ts)


def union_batches(spark: SparkSession, batches: list[DataFrame],
                  schema: T.StructType = ACTIVITY_SCHEMA) -> DataFrame:
    """``UNION ALL`` of whole batches onto the empty activity table, duplicates kept.

    One union per batch (never per row), matched by column name so a batch with
    the columns in another order still lines up."""
    seed = empty_activity_table(spark, schema)
    names = [f.name for f in schema.fields]
    return reduce(lambda acc, b: acc.unionByName(b.select(*names)), batches, seed)


def truncate_cell(c: Column, width: int = 20) -> Column:
    """Text longer than ``width`` becomes its first ``width - 3`` characters plus ``...``."""
    s = c.cast("string")
    return F.when(F.length(s) > width, F.concat(F.substring(s, 1, width - 3), F.lit("..."))).otherwise(s)


def preview(df: DataFrame, order_by: list[str], n: int = 20, width: int = 20) -> DataFrame:
    """What ``show()`` prints, as a DataFrame: the first ``n`` rows by ``order_by``,
    every cell as text cut to ``width`` characters.  ``orderBy + limit`` plans as a
    per-partition top-n, so only ``n`` rows per task reach the final merge."""
    top = df.orderBy(*order_by).limit(n)
    return top.select(*[truncate_cell(F.col(f"`{c}`"), width).alias(c) for c in df.columns])
