"""Run streaming queries that process micro-batches with regular batch code via ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from requited.session import STATE_DEFAULTS, temporary_settings
from requited.sources.paths import SharedPath, pinned
from requited.sources.scratch import scratch_scope
from requited.sources.tables import Batch

# Default processing-time trigger interval.
DEFAULT_INTERVAL = "5 seconds"


@dataclass(frozen=True)
class StreamRun:
    """A stream's checkpoint location and trigger interval. With ``every=None`` it processes available data and stops.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
    """

    checkpoint: str
    every: str | None = DEFAULT_INTERVAL
    state_partitions: int | None = None

    def part(self, name: str) -> "StreamRun":
        """Return settings with a separate checkpoint subdirectory for one stream of a multi-stream job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def trigger(self) -> dict[str, Any]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}

    def pinned(
        self, spark: SparkSession, name: str, value_factory: Callable[[], Any]
    ) -> Any:
        """Get or create a value that must stay constant for the lifetime of the checkpoint."""
        return pinned(SharedPath(spark, self.checkpoint), name, value_factory)

    def has_state(self, spark: SparkSession) -> bool:
        return (SharedPath(spark, self.checkpoint) / "state").exists()

    def read_state(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read the stream's state store as of its last committed batch."""
        return spark.read.load(self.checkpoint, "statestore", **options)


class StreamJob(Protocol):
    """A job that consumes one stream and persists its output."""

    def start(self, rows: DataFrame, run: StreamRun, /) -> StreamingQuery:
        """Start the job, or resume it from the checkpoint of ``run``."""

    def read(self) -> DataFrame:
        """Return the job's output so far."""


def start_foreach_batch(
    rows: DataFrame, process_batch: Callable[[DataFrame, Batch], None], run: StreamRun
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch. A restart may replay the last batch with the same identifier."""
    writer_id = run.pinned(rows.sparkSession, "writer", lambda: uuid4().hex)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, Batch(writer_id, batch_id))

    return (
        rows.writeStream.foreachBatch(on_batch)
        .trigger(**run.trigger())
        .start(checkpointLocation=run.checkpoint)
    )


def start_stateful_query(
    rows: DataFrame, write_batch: Callable[[DataFrame, Batch], None], run: StreamRun
) -> StreamingQuery:
    """Start a query like :func:`start_foreach_batch`, for a plan that uses the state store."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # State only advances when every row is computed, so force evaluation even if ``write_batch`` skips a replay.
        with cached(batch_df):
            if batch_df.count():
                write_batch(batch_df, batch)

    settings = {
        key: rows.sparkSession.conf.get(key, default)
        for key, default in STATE_DEFAULTS.items()
    }
    if run.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(run.state_partitions)
    with temporary_settings(rows.sparkSession, settings):
        return start_foreach_batch(rows, process_batch, run)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse within the context. Lost partitions are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
