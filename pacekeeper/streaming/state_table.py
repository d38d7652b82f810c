"""A keyed state table kept up to date from a streaming aggregation.

Each micro-batch's changed rows are appended under the table folder tagged with
the batch id (update output mode emits only keys whose aggregate changed).  The
current table is the newest row per key: one combinable aggregation over the
folder.  Appends never rewrite earlier batches, so an upsert costs what the
batch changed, not the size of the table; a replayed batch (after a failure)
writes the same rows again and the view still yields one row per key."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_appender(path: str):
    """A ``foreachBatch`` function appending each micro-batch under ``path``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.parquet(f"{path.rstrip('/')}/batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}"))

    return append


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch appended under ``path`` (``schema`` without the batch id); empty
    when no batch changed anything yet."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        return spark.read.option("recursiveFileLookup", "true").schema(full).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], full)
        raise


def current_rows(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Newest row per key (highest batch id) from a state log."""
    return (log.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("r"))
            .select(*keys, *[F.col(f"r.`{v}`").alias(v) for v in values]))


def run_until_caught_up(stream: DataFrame, *, checkpoint: str, output_mode: str = "update",
                        foreach_batch=None, sink_path: str | None = None) -> None:
    """Process everything available now (``availableNow``), then stop.  The checkpoint
    keeps offsets and operator state, so a later run picks up only new files."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    writer.trigger(availableNow=True).start().awaitTermination()
