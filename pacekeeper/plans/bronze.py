"""Jobs over the activity table as earlier loads left it (text-typed, append-only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekeeper.functions.keys import content_key
from pacekeeper.functions.time import parse_utc_instant, utc_iso_week_monday
from pacekeeper.operators import details as D
from pacekeeper.operators.parsing import parse_document
from pacekeeper.schema import ACTIVITY_SCHEMA, COLUMN_NAMES, PAYLOAD_COLUMNS, TABLE_NAME, mysql_column_types
from pacekeeper.sources import tables

_ATHLETE = T.StructType([T.StructField("id", T.LongType())])
_INTEGER_TEXT = "^-?[0-9]+$"

_TYPED_SOURCE = ["athlete", "start_date", "type", "sport_type", "distance", "moving_time", "elapsed_time",
                 "total_elevation_gain", "average_speed", "calories", "gear_id"]


def athlete_id_of(athlete_text) -> F.Column:
    """The integer ``id`` inside the athlete JSON text (null when missing or not an integer)."""
    c = F.col(athlete_text) if isinstance(athlete_text, str) else athlete_text
    return F.from_json(c, _ATHLETE).getField("id")


def integer_id(text) -> F.Column:
    """Id text read as a 64-bit integer; null unless the text is an integer that fits."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def newest_row_per_id(bronze: DataFrame, columns: list[str]) -> DataFrame:
    """Per non-null ``id``: the row with the greatest ``upload_ts`` (ties: greatest
    ``name``, then the other columns), reduced to ``columns``.  A ``max`` over a
    struct combines map-side, so an id loaded by many runs never gathers its rows."""
    rest = [c for c in columns if c not in ("upload_ts", "name", "id")]
    return (bronze.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max(F.struct("upload_ts", "name", *rest)).alias("r"))
            .select("id", *[F.col(f"r.`{c}`").alias(c) for c in ["upload_ts", "name", *rest]]))


def typed_rows(bronze: DataFrame) -> DataFrame:
    """One typed row per integer id from its newest load, plus that row's ``gear_id``."""
    newest = newest_row_per_id(bronze, _TYPED_SOURCE).where(integer_id("id").isNotNull())
    num = {"distance_m": "distance", "moving_time_s": "moving_time", "elapsed_time_s": "elapsed_time",
           "elevation_gain_m": "total_elevation_gain", "average_speed": "average_speed", "calories": "calories"}
    return newest.select(
        integer_id("id").alias("activity_id"),
        athlete_id_of("athlete").alias("athlete_id"),
        parse_utc_instant(F.col("start_date")).alias("start_time"),
        "type", "sport_type",
        *[F.col(src).try_cast("double").alias(dst) for dst, src in num.items()],
        "gear_id")


def typed_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity table typed for analysis: one row per integer id from its newest
    load, with numbers as doubles, ``start_date`` as an instant and the athlete id."""
    return typed_rows(tables.bronze(spark, tables_dir)).drop("gear_id")


def latest_activities(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Newest ``n`` distinct activities per athlete by start time (ISO text order;
    ties by numeric id), repeated loads counted once.

    Activities are first reduced to one row each (combinable).  The per-athlete
    ``row_number() <= n`` lets Catalyst keep only the top ``n`` of each athlete in
    every task before the shuffle, so a very active athlete moves ``n`` rows per
    task, not all of their activities."""
    b = tables.bronze(spark, tables_dir)
    acts = (b.select(athlete_id_of("athlete").alias("athlete_id"), "id", "start_date")
            .where(F.col("id").isNotNull() & F.col("athlete_id").isNotNull())
            .groupBy("athlete_id", "id").agg(F.max("start_date").alias("start_date")))
    w = Window.partitionBy("athlete_id").orderBy(F.col("start_date").desc_nulls_last(),
                                                 F.col("id").try_cast("bigint").desc_nulls_last(),
                                                 F.col("id").desc())
    return (acts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("athlete_id", F.col("rank").cast("int").alias("rank"), "id", "start_date"))


def weekly_totals_per_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities, distance and moving time per athlete, ISO week (Monday, UTC) and sport."""
    t = typed_activities(spark, tables_dir).where(F.col("athlete_id").isNotNull() & F.col("start_time").isNotNull())
    return (t.groupBy("athlete_id", utc_iso_week_monday(F.col("start_time")).alias("week"), "sport_type")
            .agg(F.count(F.lit(1)).alias("activities"), F.sum("distance_m").alias("distance_m"),
                 F.sum("moving_time_s").alias("moving_time_s")))


def gear_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity count, distance and last use per piece of gear (newest load per activity)."""
    t = typed_rows(tables.bronze(spark, tables_dir)).where(F.col("gear_id").isNotNull())
    return (t.groupBy("gear_id").agg(F.count(F.lit(1)).alias("activities"),
                                     F.sum("distance_m").alias("distance_m"),
                                     F.max("start_time").alias("last_used")))


def approx_distance_quantiles_per_sport(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Distance quartiles per sport from a mergeable quantile summary (rank error about
    1/accuracy of the group); ``n`` is exact; null sport is its own group."""
    t = typed_activities(spark, tables_dir).where(F.col("distance_m").isNotNull())
    q = F.percentile_approx("distance_m", [0.25, 0.5, 0.75], accuracy)
    return (t.groupBy("sport_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sport_type", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def load_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per earlier load run (one ``upload_ts``): rows loaded, empty rows (null id),
    distinct ids and exact repeats.  Rows are grouped by a content key of all 64
    columns, so repeats collapse map-side and the shuffle carries keys, not rows."""
    b = tables.bronze(spark, tables_dir)
    rows = (b.select("upload_ts", "id", content_key(*[F.col(f"`{c}`") for c in COLUMN_NAMES]).alias("row_key"))
            .groupBy("upload_ts", "id", "row_key").agg(F.count(F.lit(1)).alias("copies")))
    per_id = (rows.groupBy("upload_ts", "id")
              .agg(F.sum("copies").alias("loaded"), F.count(F.lit(1)).alias("distinct_rows")))
    return (per_id.groupBy("upload_ts")
            .agg(F.sum("loaded").alias("loaded_rows"),
                 F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("loaded"))), F.lit(0)).alias("empty_rows"),
                 F.count("id").alias("distinct_ids"),
                 (F.sum("loaded") - F.sum("distinct_rows")).alias("repeated_rows"))
            .select("upload_ts", *[F.col(c).cast("bigint").alias(c)
                                   for c in ["loaded_rows", "empty_rows", "distinct_ids", "repeated_rows"]]))


def activity_table_ddl(spark: SparkSession, tables_dir: str, text_type: str = "TEXT") -> DataFrame:
    """The MySQL column list of the activity table, one row per column in order.

    The target's stored schema must carry exactly the fixed columns; the types come
    from the fixed schema (``pacekeeper.schema.mysql_create_table`` builds the
    statement from the same rows)."""
    stored = tables.bronze(spark, tables_dir).schema.names
    if stored != COLUMN_NAMES:
        raise ValueError(f"{TABLE_NAME} does not have the activity columns in order")
    rows = mysql_column_types(ACTIVITY_SCHEMA, text_type)
    return spark.createDataFrame(rows, "position int, column_name string, sql_type string")


def _parsed_latest_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = D.latest_detail_per_activity(tables.activity_details(spark, tables_dir))
    return latest.select("activity_id", parse_document("body").alias("doc"))


def late_uploaded_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched activities that start before their athlete's newest loaded start yet are
    not in the table: what a start-time watermark would silently skip."""
    b = tables.bronze(spark, tables_dir)
    marks = (b.select(athlete_id_of("athlete").alias("athlete_id"), "start_date")
             .where(F.col("athlete_id").isNotNull())
             .groupBy("athlete_id").agg(F.max("start_date").alias("mark"))
             .where(F.col("mark").isNotNull()))
    loaded_ids = b.select("id").where(F.col("id").isNotNull()).distinct()
    docs = (_parsed_latest_details(spark, tables_dir)
            .select("activity_id", athlete_id_of(F.col("doc.athlete")).alias("athlete_id"),
                    F.col("doc.id").alias("id"), F.col("doc.start_date").alias("start_date")))
    return (docs.join(marks, "athlete_id")
            .where(F.col("start_date").isNotNull() & (F.col("start_date") < F.col("mark")))
            .join(loaded_ids, "id", "left_anti")
            .select("athlete_id", "activity_id", "start_date", "mark"))


def bronze_refetch_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per already loaded activity that was fetched again: each payload column whose
    newest loaded value differs from the newest fetched one (null differs from a
    value), both as text."""
    refetched = (D.usable_details(tables.activity_details(spark, tables_dir))
                 .select(parse_document("body").getField("id").alias("id")).distinct())
    old = newest_row_per_id(tables.bronze(spark, tables_dir).join(refetched, "id", "left_semi"), COLUMN_NAMES)
    new = (_parsed_latest_details(spark, tables_dir)
           .select(F.col("doc.id").alias("id"), "doc").where(F.col("id").isNotNull()))
    pairs = old.join(new, "id")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("old_value"),
                 F.col(f"doc.`{c}`").cast("string").alias("new_value"))
        for c in PAYLOAD_COLUMNS]))
    return (pairs.select("id", cells.alias("c"))
            .select("id", "c.column_name", "c.old_value", "c.new_value")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
