"""Replay historical data through a streaming job, for backfills and for validation against known results."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.functions.search import search_sorted
from requited.session import STREAMED_FILE_SETTINGS, temporary_settings
from requited.sources.logs import FileLog, lookup_by_partition
from requited.sources.scratch import shared_folder
from requited.streaming.runtime import StreamRun, await_queries

_BATCH_ROWS_PER_CORE = 2_000_000
_ROWS_PER_STATE_PARTITION = 100_000_000
_SMALL_SEGMENT_COUNT = 10


def _segment_number(
    rows: DataFrame, arrival_order: Column, num_segments: int
) -> Column:
    """Bucket rows by quantiles of ``arrival_order`` into segments of roughly equal size."""
    probabilities = [i / num_segments for i in range(1, num_segments)]
    boundaries = rows.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.05 / num_segments
    )
    return search_sorted(arrival_order, boundaries, "double")


class Replay:
    """Splits a table into segments and publishes them one at a time to a streaming source directory.

    Segments are consecutive ranges of the numeric column ``arrival_order``; rows with equal values share a segment.
    Each segment is limited to roughly ``max_rows`` (by default two million per core), which bounds the micro-batch
    size. ``run`` and ``output`` provide a new checkpoint and output location for the consuming job.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_order: Column,
        min_segments: int = 3,
        max_rows: int | None = None,
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self.row_count = rows.count()
        num_cores = self._spark.sparkContext.defaultParallelism
        self.segments = max(
            min_segments,
            math.ceil(self.row_count / (max_rows or num_cores * _BATCH_ROWS_PER_CORE)),
        )

        root = shared_folder(self._spark).fresh("replay")
        state_partitions = max(num_cores, self.row_count // _ROWS_PER_STATE_PARTITION)
        self.run = StreamRun(
            (root / "checkpoint").uri, every=None, state_partitions=state_partitions
        )
        self.output = (root / "output").uri
        self._staged = root / "staged"
        self._delivered = root / "delivered"
        self._delivered.make_folder()

        segmented = rows.withColumn(
            "segment",
            _segment_number(rows, arrival_order.cast("double"), self.segments),
        )
        if self.segments > _SMALL_SEGMENT_COUNT:
            # Rebalance to avoid every task writing a small file to every segment.
            segmented = segmented.hint("rebalance", "segment")
        with temporary_settings(self._spark, STREAMED_FILE_SETTINGS):
            segmented.write.partitionBy("segment").parquet(self._staged.uri)
        self._waiting = [
            f"segment={number}"
            for number in sorted(self._staged.partition_values("segment"), key=int)
        ]

    def as_log(self, topic: str) -> FileLog:
        """Expose the published records as a log. Segments are bounded but unsorted, so each is read as one batch."""
        return FileLog(self._spark, self._delivered.uri, topic, max_batch_bytes=None)

    def onward_log(self, topic: str) -> FileLog:
        """Create an empty intermediate log, from which the downstream stage also reads each segment as one batch."""
        return FileLog(
            self._spark, f"{self.output}/{topic}", topic, max_batch_bytes=None
        )

    def stream(self) -> DataFrame:
        """Read the published rows as a streaming DataFrame."""
        return self._spark.readStream.load(
            self._delivered.uri, "parquet", self._schema, recursiveFileLookup=True
        )

    def deliveries(self) -> Iterator[bool]:
        """Publish one segment per iteration and yield whether it is the last. An empty table yields once.

        The job must consume each segment within its iteration, after which the copy is deleted.
        """
        if not self._waiting:
            yield True
        while self._waiting:
            segment = self._staged / self._waiting.pop(0)
            segment.publish_as(self._delivered / segment.name)
            yield not self._waiting
            segment.discard()

    def feed(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """After publishing each segment, start the job from its checkpoint and wait for it to catch up and stop."""
        for _ in self.deliveries():
            await_queries(start_query(self.stream()))


def get_offset_arrival_order(records: DataFrame) -> tuple[Column, list[int]]:
    """Return an arrival order that normalizes each log partition's offsets to [0, 1), and the partition ids."""
    offset_ranges = (
        records.groupBy("log_partition")
        .agg(F.min("log_offset"), F.max("log_offset"))
        .collect()
    )
    min_offset = lookup_by_partition(
        {str(partition): low for partition, low, _ in offset_ranges}
    )
    offset_span = lookup_by_partition(
        {str(partition): high - low + 1 for partition, low, high in offset_ranges}
    )
    return (F.col("log_offset") - min_offset) / offset_span, [
        partition for partition, _, _ in offset_ranges
    ]
