"""The fixed activity record: one ``StructType`` that drives parsing, the target
table layout and the MySQL DDL.

The schema is never inferred and never evolves.  Numbers and nested values stay
text in the target table, so a document always loads even when the API adds
keys or changes a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAME = "activity_detail_bronze"

# The 64 columns of the activity table, in table order, with their Spark types.
ACTIVITY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("resource_state", T.IntegerType()),
    ("athlete", T.StringType()),
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("distance", T.StringType()),
    ("moving_time", T.StringType()),
    ("elapsed_time", T.StringType()),
    ("total_elevation_gain", T.StringType()),
    ("type", T.StringType()),
    ("sport_type", T.StringType()),
    ("workout_type", T.StringType()),
    ("start_date", T.StringType()),
    ("start_date_local", T.StringType()),
    ("timezone", T.StringType()),
    ("utc_offset", T.StringType()),
    ("location_city", T.StringType()),
    ("location_state", T.StringType()),
    ("location_country", T.StringType()),
    ("achievement_count", T.StringType()),
    ("kudos_count", T.StringType()),
    ("comment_count", T.StringType()),
    ("athlete_count", T.StringType()),
    ("photo_count", T.StringType()),
    ("map", T.StringType()),
    ("trainer", T.BooleanType()),
    ("commute", T.BooleanType()),
    ("manual", T.BooleanType()),
    ("private", T.BooleanType()),
    ("visibility", T.StringType()),
    ("flagged", T.BooleanType()),
    ("gear_id", T.StringType()),
    ("start_latlng", T.StringType()),
    ("end_latlng", T.StringType()),
    ("average_speed", T.StringType()),
    ("max_speed", T.StringType()),
    ("has_heartrate", T.BooleanType()),
    ("heartrate_opt_out", T.BooleanType()),
    ("display_hide_heartrate_option", T.BooleanType()),
    ("elev_high", T.StringType()),
    ("elev_low", T.StringType()),
    ("upload_id", T.StringType()),
    ("upload_id_str", T.StringType()),
    ("external_id", T.StringType()),
    ("from_accepted_tag", T.BooleanType()),
    ("pr_count", T.BooleanType()),
    ("total_photo_count", T.StringType()),
    ("has_kudoed", T.BooleanType()),
    ("description", T.StringType()),
    ("calories", T.StringType()),
    ("perceived_exertion", T.StringType()),
    ("prefer_perceived_exertion", T.StringType()),
    ("segment_efforts", T.StringType()),
    ("splits_metric", T.StringType()),
    ("splits_standard", T.StringType()),
    ("laps", T.StringType()),
    ("gear", T.StringType()),
    ("photos", T.StringType()),
    ("stats_visibility", T.StringType()),
    ("hide_from_home", T.BooleanType()),
    ("device_name", T.StringType()),
    ("embed_token", T.StringType()),
    ("similar_activities", T.StringType()),
    ("available_zones", T.StringType()),
    ("upload_ts", T.TimestampType()),
]

ACTIVITY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACTIVITY_COLUMNS])

COLUMN_NAMES: list[str] = [n for n, _ in ACTIVITY_COLUMNS]
LOAD_TIME_COLUMN = "upload_ts"
# Every column that comes from the document; the load time is stamped, not parsed.
PAYLOAD_COLUMNS: list[str] = [n for n in COLUMN_NAMES if n != LOAD_TIME_COLUMN]
BOOLEAN_COLUMNS: list[str] = [n for n, t in ACTIVITY_COLUMNS if isinstance(t, T.BooleanType)]
STRING_COLUMNS: list[str] = [n for n, t in ACTIVITY_COLUMNS if isinstance(t, T.StringType)]

# A variant of the schema that reads pr_count as the count its name says it is.
def schema_with_overrides(overrides: dict[str, T.DataType]) -> T.StructType:
    """Return the activity schema with some column types replaced, keeping order."""
    unknown = set(overrides) - set(COLUMN_NAMES)
    if unknown:
        raise ValueError(f"not activity columns: {sorted(unknown)}")
    return T.StructType([T.StructField(f.name, overrides.get(f.name, f.dataType), True)
                         for f in ACTIVITY_SCHEMA.fields])


def empty_activity_table(spark: SparkSession, schema: T.StructType = ACTIVITY_SCHEMA) -> DataFrame:
    """Zero rows with the full activity schema; the seed every batch is unioned onto."""
    return spark.createDataFrame([], schema)


_MYSQL_TYPES = {
    T.IntegerType: "INT",
    T.LongType: "BIGINT",
    T.BooleanType: "BOOLEAN",
    T.TimestampType: "TIMESTAMP",
    T.DoubleType: "DOUBLE",
}


def mysql_column_types(schema: T.StructType = ACTIVITY_SCHEMA,
                       text_type: str = "TEXT") -> list[tuple[int, str, str]]:
    """``(position, column_name, sql_type)`` for each column, 1-based, in schema order.

    Strings map to ``text_type`` (``TEXT`` holds 64 KB in MySQL; pass ``MEDIUMTEXT``
    for longer descriptions)."""
    out = []
    for i, f in enumerate(schema.fields, start=1):
        if isinstance(f.dataType, T.StringType):
            sql = text_type
        else:
            try:
                sql = _MYSQL_TYPES[type(f.dataType)]
            except KeyError as e:
                raise ValueError(f"no MySQL type for {f.name}: {f.dataType}") from e
        out.append((i, f.name, sql))
    return out


def mysql_create_table(table: str = TABLE_NAME, schema: T.StructType = ACTIVITY_SCHEMA,
                       text_type: str = "TEXT") -> str:
    """``CREATE TABLE IF NOT EXISTS`` for MySQL: backtick-quoted names (``type``,
    ``map`` and ``private`` are reserved), all columns nullable, no key."""
    cols = ",\n".join(f"  `{name}` {sql} NULL" for _, name, sql in mysql_column_types(schema, text_type))
    return f"CREATE TABLE IF NOT EXISTS `{table}` (\n{cols}\n)"
