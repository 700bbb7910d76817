"""Spark session creation and configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Settings for sessions created by the library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every agent step and micro-batch reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Recommended for ``build_session`` on a single machine, where the overhead of many small plans dominates runtime.
SINGLE_MACHINE_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:NewSize=768m -XX:ReservedCodeCacheSize=768m"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "1m",
    # Without per-session class loaders, generated code is compiled once instead of twice.
    "spark.sql.artifact.isolation.enabled": "false",
}

# The settings below are defaults only: values set by the cluster, spark-submit or the caller take precedence.
TUNING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text compresses well and is expensive to parse, so even small shuffle partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Rows hold whole documents, so the default batch of 4,096 rows can exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# As Python objects, an Arrow batch takes many times its size, outside the executor heap. The default batch is 64 MB.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 * 2**19)}

# File size is a poor estimate of parsed or exploded data size, so broadcast only on AQE runtime statistics.
BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
}

# Use RocksDB on a cluster, where streaming state far exceeds executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint manager spawns several shell processes for every file rename.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _set_if_missing(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    app_name: str = "casewright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the given settings and the library's defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _set_if_missing(spark, {"spark.sql.session.timeZone": "UTC"})
    return tune_session(apply_required_settings(spark))


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply the only setting required for correctness: allow duplicate JSON keys, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless a size is already configured."""
    _set_if_missing(spark, BATCH_SETTINGS)


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults for joins, scans and streaming state without overriding existing settings."""
    _set_if_missing(spark, TUNING_SETTINGS)
    if is_local(spark):
        # Streams and model calls use every shuffle partition, and Spark's default of 200 is too many for one machine.
        num_partitions = str(2 * spark.sparkContext.defaultParallelism)
        _set_if_missing(
            spark, LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": num_partitions}
        )
    else:
        _set_if_missing(spark, CLUSTER_SETTINGS)
    if all(spark.conf.get(key, None) is None for key in BROADCAST_SETTINGS):
        _set_if_missing(spark, BROADCAST_SETTINGS)
    return spark
