"""Session-level helpers: settings the JSON checks need and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# RFC 8259 allows an object to repeat a key; the parsed value is the last one.
# Spark's variant parser rejects repeats unless this is on.
_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def ensure_json_settings(spark: SparkSession) -> None:
    """Turn on the settings the strict JSON checks in ``pacekeeper.functions.json`` rely on."""
    for key, value in _JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_scratch_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Landed responses and lineage cuts are written below it, so every executor
    can read them and they outlive a lost executor.  On a cluster an unset
    folder is an error: a machine-local folder would not be shared.  A local-mode
    session (driver and executors on one machine) gets a fresh temporary folder
    as its checkpoint folder instead."""
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pacekeeper-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the shared scratch folder for this run."""
    return f"{shared_scratch_dir(spark)}/pacekeeper/{purpose}-{uuid.uuid4().hex}"


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared scratch folder and read it back.

    What follows starts from files that every executor can read, so a lost executor costs its
    own tasks only, and costly columns are computed once."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 2 << 30) -> dict[str, str]:
    """Session settings for a large load, sized from the bytes it reads.

    Tasks and shuffle partitions take ``target_partition_bytes`` of (compressed) input
    each, with at least two waves of the cluster's cores.  Their product is the number of
    shuffle blocks that Spark keeps track of, so a very large load needs large partitions;
    rows beyond an executor's memory spill.  Adaptive execution merges small partitions
    and splits skewed ones (a hot account or activity)."""
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(target_partition_bytes, 256 << 20)),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.variant.allowDuplicateKeys": "true",
        # streaming state (one newest document per activity) lives on disk, not the heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
