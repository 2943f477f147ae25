"""Arrival-order matching on the matcher's own clock, so producer timestamps cannot drop or expire a like."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.functions.pairs import recipient, sender
from requited.functions.times import floor_div
from requited.operators.like_history import LIKE_LIFETIME
from requited.operators.ordering import with_preceding_aggregates
from requited.operators.records import decode_swipes, is_valid
from requited.schemas import INT, LONG, TEXT, TIME, columns
from requited.sources.logs import EARLIEST
from requited.sources.tables import AppendTable, Batch
from requited.sources.warehouse import Warehouse
from requited.streaming.matcher import publish_events
from requited.streaming.runtime import StreamRun, start_stateful_query
from requited.streaming.wait_state import (
    EXPIRED,
    LIKE_OUTCOMES,
    WaitPolicy,
    build_wait_events,
)

ARRIVAL_ORDER = ("arrived_at", "log_partition", "log_offset")
LIKE_OUTCOME = columns(
    log_partition=INT,
    log_offset=LONG,
    user_id=TEXT,
    target_id=TEXT,
    arrived_at=TIME,
    outcome=TEXT,
    waiting_since=TIME,
)
_OFFSETS_PER_BLOCK = 500_000


def with_arrival_times(records: DataFrame) -> DataFrame:
    """Add ``arrived_at`` to stored log records: the running maximum of ``log_time`` within each log partition."""
    offset_block = floor_div(F.col("log_offset"), _OFFSETS_PER_BLOCK)
    with_prior_max = with_preceding_aggregates(
        records,
        ["log_offset"],
        offset_block,
        {"arrived_at": (F.max, "log_time")},
        ["log_partition"],
    )
    return with_prior_max.withColumn("arrived_at", F.greatest("arrived_at", "log_time"))


class ArrivalMatcher:
    """Publishes matches to the warehouse's match log, stores each like's outcome, and quarantines invalid records.

    Arrival times never decrease, so no like is late and expired state can be evicted without a grace period.
    """

    def __init__(self, warehouse: Warehouse, lifetime: timedelta = LIKE_LIFETIME):
        self.outcomes = AppendTable(
            warehouse.spark, warehouse.table_location("like_outcomes"), LIKE_OUTCOME
        )
        self.quarantine = warehouse.quarantine("arrival-matcher")
        self._warehouse = warehouse
        self._policy = WaitPolicy(lifetime, grace=timedelta(0))

    def follow(
        self, run: StreamRun, starting_offsets: str = EARLIEST
    ) -> StreamingQuery:
        """Start matching on the live swipe log, using the micro-batch timestamp as each record's arrival time.

        Spark checkpoints that timestamp, so a retried batch produces the same matches and ids.
        """
        records = self._warehouse.swipe_log.subscribe(run.checkpoint, starting_offsets)
        return self.start(records.withColumn("arrived_at", F.current_timestamp()), run)

    def start(self, records: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start matching on log records with an ``arrived_at`` column. Batches must arrive in ``ARRIVAL_ORDER``."""
        swipe_time = F.when(is_valid(), F.col("arrived_at")).otherwise(
            F.col("log_time")
        )
        swipes = decode_swipes(records).drop("origin_id").withColumn("time", swipe_time)
        events = build_wait_events(swipes, "time", self._policy, run, every_like=True)
        return start_stateful_query(
            events.filter(F.col("event") != EXPIRED), self._store, run
        )

    def read(self) -> DataFrame:
        return self.outcomes.read()

    def _store(self, events: DataFrame, batch: Batch) -> None:
        outcomes = events.filter(F.col("event").isin(*LIKE_OUTCOMES)).select(
            F.col("log_partition").cast(INT),
            "log_offset",
            sender().alias("user_id"),
            recipient().alias("target_id"),
            F.timestamp_micros("liked_us").alias("arrived_at"),
            F.col("event").alias("outcome"),
            F.timestamp_micros("wait_us").alias("waiting_since"),
        )
        self.outcomes.append(outcomes, batch)
        publish_events(events, batch, self._warehouse.match_log, self.quarantine)
