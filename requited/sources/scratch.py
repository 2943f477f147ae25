"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor and cuts the lineage. It also has a measured size, so Spark broadcasts it
only when it really is small, and it joins as a plain scan, which lets adaptive execution split a hot key.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from requited.session import INTERMEDIATE_SETTINGS, temporary_settings
from requited.sources.paths import OwnPath, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[OwnPath]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> SharedPath:
    """Return the configured shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="requited-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for a job's persistent output."""
    return shared_folder(spark).fresh(label).uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete intermediate tables created inside the block on exit. Results must be written out before then."""
    created_paths: list[OwnPath] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in created_paths:
            folder.discard()


def intermediate_folder(spark: SparkSession, label: str) -> OwnPath:
    """Return a unique path in the shared directory, deleted when the enclosing :func:`scratch_scope`, if any, exits."""
    folder = shared_folder(spark).fresh(label)
    _scoped_paths.get([]).append(folder)
    return folder


def _store(rows: DataFrame, folder: SharedPath) -> DataFrame:
    with temporary_settings(rows.sparkSession, INTERMEDIATE_SETTINGS):
        rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def _materialize_with_metrics(
    rows: DataFrame, folder: SharedPath, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_cols = [
        metric.alias(name)
        for name, metric in {"count": F.count("*"), **metrics}.items()
    ]
    return _store(rows.observe(observation, *metric_cols), folder), observation.get


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to an intermediate table and read it back, so they are computed only once."""
    return _store(rows, intermediate_folder(rows.sparkSession, label))


def materialize_bucketed(
    rows: DataFrame, label: str, key: str, num_buckets: int
) -> DataFrame:
    """Materialize ``rows`` as a bucketed table, so that later joins on ``key`` shuffle only the other side.

    Input already partitioned to match the buckets produces one file per bucket. Spark reads bucketing metadata only
    from the catalog, but the entry can be dropped as soon as the table is resolved.
    """
    return _write_bucketed(
        rows, intermediate_folder(rows.sparkSession, label), key, num_buckets
    )


def _write_bucketed(
    rows: DataFrame, folder: SharedPath, key: str, num_buckets: int
) -> DataFrame:
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.requited_{uuid4().hex}"
    try:
        with temporary_settings(spark, INTERMEDIATE_SETTINGS):
            rows.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, "parquet", path=folder.qualified
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class WorkingTable:
    """The materialized state of an iterative job. Each update deletes the previous state.

    ``rows`` holds the current state. ``count`` and the metrics in ``measured`` are observed during the write.
    """

    def __init__(self, rows: DataFrame, label: str, **metrics: Column):
        self._home = intermediate_folder(rows.sparkSession, label)
        self._folder: OwnPath | None = None
        self.update(rows, **metrics)

    def update(self, rows: DataFrame, **metrics: Column) -> None:
        """Materialize ``rows``, which may be derived from the current state, as the new state."""
        previous_dir, self._folder = self._folder, self._home.fresh("state")
        self.rows, self.measured = _materialize_with_metrics(
            rows, self._folder, **metrics
        )
        self.count = self.measured["count"]
        if previous_dir:
            previous_dir.discard()


class BucketedWorkingTable:
    """Like :class:`WorkingTable`, but bucketed as in :func:`materialize_bucketed` and without metrics."""

    def __init__(self, rows: DataFrame, label: str, key: str, num_buckets: int):
        self._home = intermediate_folder(rows.sparkSession, label)
        self._layout = (key, num_buckets)
        self._folder: OwnPath | None = None
        self.update(rows)

    def update(self, rows: DataFrame) -> None:
        previous_dir, self._folder = self._folder, self._home.fresh("state")
        self.rows = _write_bucketed(rows, self._folder, *self._layout)
        if previous_dir:
            previous_dir.discard()


class AccumulatingTable:
    """An append-only table that collects the finalized rows from each step of an iterative job."""

    def __init__(self, spark: SparkSession, label: str):
        self._home = intermediate_folder(spark, label)
        self._schema: StructType | None = None

    def add(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Append one step's rows and return the materialized DataFrame and its row count."""
        self._schema = rows.schema
        materialized_df, metrics = _materialize_with_metrics(
            rows, self._home.fresh("step")
        )
        return materialized_df, metrics["count"]

    def read(self) -> DataFrame:
        return self._home.spark.read.load(
            self._home.uri, "parquet", self._schema, recursiveFileLookup=True
        )
