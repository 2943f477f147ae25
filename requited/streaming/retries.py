"""Deduplicate client retries in the stream of swipe requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.functions.times import HOUR, to_micros, period_index
from requited.operators.joins import prefilter_by_batch_keys
from requited.schemas import SWIPE, SWIPE_REQUEST, TIME, columns
from requited.sources.tables import AppendTable, Batch
from requited.streaming.recent_rows import RecentRows, max_timestamp_us
from requited.streaming.runtime import StreamRun, start_foreach_batch

_SEEN_SWIPE_SCHEMA = columns(SWIPE, ingest_time=TIME)


def drop_retries(requests: DataFrame, dedup_window: timedelta = HOUR) -> DataFrame:
    """Keep a request unless a duplicate, kept or dropped, arrived less than ``dedup_window`` before it.

    Only the first duplicate in each period of that length can be kept, so duplicates are aggregated before the
    shuffle, which reduces a burst of retries to one row per period.
    """
    periods = requests.groupBy(
        *SWIPE.names, period_index("ingest_time", dedup_window).alias("period")
    ).agg(
        F.min(F.struct("ingest_time", "request_id")).alias("first"),
        F.max("ingest_time").alias("last"),
    )
    previous_time = F.lag("last").over(
        Window.partitionBy(*SWIPE.names).orderBy("period")
    )
    gap_us = F.unix_micros("first.ingest_time") - F.unix_micros(previous_time)
    deduplicated = periods.withColumn("silence", gap_us).filter(
        F.coalesce(F.col("silence") >= to_micros(dedup_window), F.lit(True))
    )
    return deduplicated.select("first.request_id", *SWIPE.names, "first.ingest_time")


class RetryFilter:
    """Applies :func:`drop_retries` to a time-ordered stream, keeping the last ``dedup_window`` of swipes as state.

    Spark's ``dropDuplicatesWithinWatermark`` measures from the first occurrence rather than the last, and evicts it
    at a time that depends on batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, location: str, dedup_window: timedelta = HOUR
    ):
        self.kept = AppendTable(spark, f"{location}/kept", SWIPE_REQUEST)
        self.seen = RecentRows(
            spark, f"{location}/seen", _SEEN_SWIPE_SCHEMA, "ingest_time"
        )
        self._quiet = dedup_window

    def start(self, requests: DataFrame, run: StreamRun) -> StreamingQuery:
        return start_foreach_batch(requests, self._handle, run)

    def read(self) -> DataFrame:
        return self.kept.read()

    def _handle(self, requests: DataFrame, batch: Batch) -> None:
        if self.seen.has(batch):
            return
        # Previously seen swipes have a null request id, so they suppress retries without appearing in the output.
        with_history = requests.unionByName(
            prefilter_by_batch_keys(self.seen.read(), requests, SWIPE.names),
            allowMissingColumns=True,
        )
        self.kept.append(
            drop_retries(with_history, self._quiet).filter(
                F.col("request_id").isNotNull()
            ),
            batch,
        )
        clock = max_timestamp_us(requests, "ingest_time")
        cutoff_us = clock - to_micros(self._quiet) + 1
        recent = requests.filter(F.unix_micros("ingest_time") >= cutoff_us)
        last_seen = recent.groupBy(*SWIPE.names).agg(
            F.max("ingest_time").alias("ingest_time")
        )
        self.seen.advance(last_seen, cutoff_us, batch)
