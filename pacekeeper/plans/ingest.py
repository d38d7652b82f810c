"""The load itself: recorded detail responses to rows of the activity table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.functions.json import body_kind, usable_response
from pacekeeper.functions.keys import content_key
from pacekeeper.operators.details import latest_detail_per_activity, usable_details
from pacekeeper.operators.parsing import documents_to_activities, preview as preview_rows
from pacekeeper.operators.parsing import union_batches as union_onto_empty
from pacekeeper.operators.validation import quarantine_rejects as rejects
from pacekeeper.plans.bronze import newest_row_per_id
from pacekeeper.schema import COLUMN_NAMES, PAYLOAD_COLUMNS
from pacekeeper.session import ensure_json_settings, settle
from pacekeeper.sinks.jdbc import append_jdbc, ensure_table
from pacekeeper.sinks.parquet import append_parquet_partitioned
from pacekeeper.sources import tables


ON_ERROR = ("reject", "keep", "fail")


def activity_batch(details: DataFrame, load_ts=None, on_error: str = "reject") -> DataFrame:
    """Detail responses parsed, flattened and stamped: one 64-column row per loaded
    response, in table order.  A plan of scan, filter and projection only: no
    shuffle and no Python.

    ``on_error`` decides what happens to responses that are not usable:
    ``reject`` leaves them out (``quarantine_rejects`` keeps them apart),
    ``keep`` loads every well-formed JSON object whatever its status, so API
    error objects become rows with only the load time set, and ``fail`` stops
    the job at the first unusable response."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    ensure_json_settings(details.sparkSession)
    if on_error == "reject":
        docs = usable_details(details)
    elif on_error == "keep":
        docs = details.where(F.coalesce(body_kind(details) == F.lit("object"), F.lit(False)))
    else:
        ok = usable_response(details, "object")
        docs = details.where(F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit("unusable detail response (status not 200 or body not a JSON object)"))))
    return documents_to_activities(docs.select(F.col("body").alias("value")), "value", load_ts)


def append_batch(batch: DataFrame, parquet_path: str | None = None, jdbc_url: str | None = None,
                 jdbc_properties: dict | None = None) -> None:
    """Append the rows of one load to the date-partitioned Parquet copy and/or the JDBC table.

    With both targets the parsed rows are written to the scratch folder first, so that no
    document is parsed twice and both get the same rows."""
    if parquet_path and jdbc_url:
        batch = settle(batch, "batch")
    if parquet_path:
        append_parquet_partitioned(batch, parquet_path)
    if jdbc_url:
        ensure_table(batch.sparkSession, jdbc_url, jdbc_properties or {})
        append_jdbc(batch, jdbc_url, jdbc_properties or {})


def load_activities(spark: SparkSession, tables_dir: str, *, parquet_path: str | None = None,
                    jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                    rejects_path: str | None = None, load_ts=None, on_error: str = "reject") -> None:
    """The whole load from recorded responses: append one batch to the date-partitioned
    Parquet copy and/or the JDBC table, and the refused responses to ``rejects_path``.
    One load time for the whole run; appends are at-least-once per partition.
    ``pacekeeper.plans.live.load_live_activities`` does the same from the live API."""
    ts = load_ts if load_ts is not None else datetime.now(timezone.utc)
    batch = activity_batch(tables.activity_details(spark, tables_dir), ts, on_error)
    if rejects_path:
        (rejects(tables.listing_pages(spark, tables_dir), tables.activity_details(spark, tables_dir))
         .write.mode("append").parquet(rejects_path))
    append_batch(batch, parquet_path, jdbc_url, jdbc_properties)


def ingest_activities(spark: SparkSession, tables_dir: str, load_ts=None, on_error: str = "reject") -> DataFrame:
    """The rows one load appends to the activity table from the recorded detail
    responses.  Every usable response is loaded, as the table is append-only and
    keyless; ``load_ts`` defaults to one instant for the whole run."""
    ts = load_ts if load_ts is not None else datetime.now(timezone.utc)
    return activity_batch(tables.activity_details(spark, tables_dir), ts, on_error)


def incremental_batch(spark: SparkSession, tables_dir: str, load_ts=None) -> DataFrame:
    """Only what changed since the table was last loaded: the newest usable version
    of each activity whose id is not in the table yet, or whose 63 payload columns
    differ from the newest loaded row of that id.  Loading this instead of every
    response keeps reruns from piling up copies.

    Both sides are reduced to one row per id before the join.  The table side is
    shuffled as a content key with its load time and name; the new side keeps its documents."""
    ts = load_ts if load_ts is not None else datetime.now(timezone.utc)
    latest = latest_detail_per_activity(tables.activity_details(spark, tables_dir))
    new = documents_to_activities(latest.select(F.col("body").alias("value")), "value", ts)
    new = new.where(F.col("id").isNotNull()).withColumn(
        "new_key", content_key(*[F.col(f"`{c}`") for c in PAYLOAD_COLUMNS]))
    loaded = tables.bronze(spark, tables_dir).select(
        "id", "upload_ts", "name", content_key(*[F.col(f"`{c}`") for c in PAYLOAD_COLUMNS]).alias("old_key"))
    old = newest_row_per_id(loaded, ["id", "upload_ts", "name", "old_key"]).select("id", "old_key")
    changed = new.join(old, "id", "left").where(F.col("old_key").isNull() | (F.col("old_key") != F.col("new_key")))
    return changed.select(*[F.col(f"`{c}`") for c in COLUMN_NAMES])


def parse_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parse step alone over the saved JSON documents: each line's text read with
    the fixed schema, flattened, stamped; lines that are not objects give empty rows,
    as the load itself would."""
    docs = tables.landed_documents(spark, tables_dir).select("value")
    return documents_to_activities(docs, "value", datetime.now(timezone.utc))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity table after this load: earlier rows plus the new batch, as one
    ``UNION ALL`` onto the empty table."""
    old = tables.bronze(spark, tables_dir)
    new = ingest_activities(spark, tables_dir)
    return union_onto_empty(spark, [old, new])


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 rows of the activity table by load time and id (the other
    columns break ties), cells cut to 20 characters, as a console preview shows them."""
    b = tables.bronze(spark, tables_dir)
    order = ["upload_ts", "id"] + [c for c in b.columns if c not in ("upload_ts", "id")]
    return preview_rows(b, order, n=20)
