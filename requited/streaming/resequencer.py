"""Reorder likes from independently advancing log partitions by time, upstream of the matcher."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.functions.times import MINUTE, floor_div, to_micros
from requited.operators.ordering import with_preceding_aggregates
from requited.operators.records import (
    POSITIONED_SWIPE,
    decode_swipes,
    is_valid,
    filter_rejected,
)
from requited.schemas import LOG_POSITION
from requited.sources.logs import lookup_by_partition
from requited.sources.scratch import materialize
from requited.sources.tables import AppendTable, Batch
from requited.streaming.clock import BEGINNING, END
from requited.streaming.recent_rows import RecentRows
from requited.streaming.runtime import StreamRun, start_foreach_batch

_OFFSETS_PER_BLOCK = 10_000
_LOG_METADATA_COLUMNS = ["log_offset", "log_partition", "log_time"]


class Resequencer:
    """Buffers likes and appends them to the ``ordered`` table once no partition can deliver an earlier one.

    Each partition has its own clock: the maximum timestamp seen in it. A record more than ``lateness`` behind its
    partition's clock is quarantined as ``late``. All data before the minimum clock minus ``lateness`` is therefore
    complete. Spark's watermark follows the fastest partition instead, and would drop records from a lagging one.

    Output is sorted and written as small files, so ``ordered.stream()`` reads even a large backlog in bounded batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitions: Collection[int],
        quarantine: AppendTable,
        lateness: timedelta = 10 * MINUTE,
    ):
        self.ordered = AppendTable(spark, f"{location}/ordered", POSITIONED_SWIPE)
        self.held = RecentRows(spark, f"{location}/held", POSITIONED_SWIPE, "log_time")
        self._partitions = {str(partition) for partition in partitions}
        self._quarantine = quarantine
        self._lateness_us = to_micros(lateness)

    def start(self, records: DataFrame, run: StreamRun) -> StreamingQuery:
        return start_foreach_batch(records, self._handle, run)

    def close(self) -> None:
        """Flush all buffered likes once the log has ended."""
        remaining = self.held.read()
        self._release(remaining, Batch("close", 0))
        self.held.advance(remaining, END, Batch("close", 0))

    def _handle(self, records: DataFrame, batch: Batch) -> None:
        if self.held.has(batch):
            return
        clocks = self.held.progress().get("clocks", {})
        max_times = records.groupBy("log_partition").agg(
            F.max(F.unix_micros("log_time"))
        )
        batch_clocks = {
            str(partition): time_us for partition, time_us in max_times.collect()
        }
        if unknown := batch_clocks.keys() - self._partitions:
            raise ValueError(f"records of undeclared log partitions: {sorted(unknown)}")
        new_clocks = {
            key: max(clocks.get(key, BEGINNING), batch_clocks.get(key, BEGINNING))
            for key in self._partitions
        }
        watermark_us = min(new_clocks.values(), default=BEGINNING) - self._lateness_us

        validated = materialize(self._judge(records, clocks), "judged")
        likes = validated.filter(is_valid()).select(*POSITIONED_SWIPE.names)
        ready_likes = (
            self.held.read()
            .unionByName(likes)
            .filter(F.unix_micros("log_time") < watermark_us)
        )
        self._quarantine.append(filter_rejected(validated, "swipe_log"), batch)
        self._release(ready_likes, batch)
        self.held.advance(likes, watermark_us, batch, clocks=new_clocks)

    def _release(self, likes: DataFrame, batch: Batch) -> None:
        self.ordered.append(likes.orderBy(*LOG_POSITION.names), batch, is_sorted=True)

    def _judge(self, records: DataFrame, clocks: dict[str, int]) -> DataFrame:
        """Return decoded on-time likes, plus late or undecodable records with their ``reason`` and payload."""
        late = materialize(
            self._late_stamps(records.select(*_LOG_METADATA_COLUMNS), clocks), "late"
        ).withColumn("late", F.lit("late"))
        flagged = records.select(*LOG_POSITION.names, "payload").join(
            late, _LOG_METADATA_COLUMNS, "left"
        )
        decoded = decode_swipes(flagged).withColumn(
            "reason", F.coalesce("late", "reason")
        )
        filtered = decoded.filter(~is_valid() | F.col("is_like"))
        return filtered.select(
            *POSITIONED_SWIPE.names,
            "reason",
            F.when(~is_valid(), F.col("payload")).alias("payload"),
        )

    def _late_stamps(self, metadata: DataFrame, clocks: dict[str, int]) -> DataFrame:
        """Find late records from log positions and timestamps alone, to avoid shuffling or sorting payloads."""
        block = floor_div(F.col("log_offset"), _OFFSETS_PER_BLOCK)
        with_max_time = with_preceding_aggregates(
            metadata,
            ["log_offset"],
            block,
            {"shown": (F.max, "log_time")},
            ["log_partition"],
        )
        clock = F.greatest(F.unix_micros("shown"), lookup_by_partition(clocks))
        return (
            with_max_time.filter(F.unix_micros("log_time") < clock - self._lateness_us)
            .select(*_LOG_METADATA_COLUMNS)
            .distinct()
        )
