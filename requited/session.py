"""Spark session settings. These affect performance and memory usage, never results."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied to all of the library's writes, including those in externally created sessions.
STEP_SETTINGS = {
    # Spark disables AQE for stateful streaming queries, but the batch steps in their sinks need it.
    "spark.sql.adaptive.enabled": "true",
    # One user can account for a third of all rows, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Materializing an intermediate table truncates its lineage, so its shuffle files can be removed without waiting for GC.
INTERMEDIATE_SETTINGS = {
    **STEP_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Settings for writing files that a streaming query will read.
STREAMED_FILE_SETTINGS = {
    **STEP_SETTINGS,
    # Each row group is read by one task. At the default of 128 MB, a micro-batch has fewer row groups than cores.
    "parquet.block.size": str(4 << 20),
    # Avoid rebuilding dictionaries for every small row group.
    "parquet.enable.dictionary": "false",
    # Small row groups use little memory, so a task can write to several partitions concurrently without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# Broadcasts go through the driver, which is expensive when a job joins a new table of all nodes in every iteration.
ITERATION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# Opening files dominates small writes to many partitions, so limit coalescing to preserve parallelism.
PARTITIONED_WRITE_SETTINGS = {
    **STEP_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4KB",
}

# Lake writes also truncate lineage, so a series of writes retains only one write's shuffle files at a time.
LAKE_WRITE_SETTINGS = {**INTERMEDIATE_SETTINGS, **PARTITIONED_WRITE_SETTINGS}

# Only DataSource V2 readers can compute counts from file footers (aggregate pushdown).
FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,text",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.orc.aggregatePushdown": "true",
}

# Unless overridden by the session, keep streaming state off-heap in RocksDB and checkpoint only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Rows containing packed events are large, and a Python worker holds several copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
}

SESSION_SETTINGS = {
    **STEP_SETTINGS,
    # Recording the call site of every column expression slows down the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults on the cluster specified by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    app_name: str, cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition and one file listing task per core."""
    cores = cores or os.cpu_count()
    parallelism_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    local_settings = {
        "spark.master": f"local[{cores}]",
        **dict.fromkeys(parallelism_keys, str(cores)),
    }
    return build_session(app_name, {**local_settings, **(settings or {})})


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
