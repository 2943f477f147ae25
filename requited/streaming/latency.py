"""Latency from the like that completes a match to the delivery of its notification."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.functions.pairs import has_both_ids
from requited.functions.times import DAY, MINUTE, floor_div, to_micros, period_index
from requited.operators.joins import prefilter_by_batch_keys
from requited.operators.ordering import with_preceding_aggregates
from requited.schemas import LONG, TEXT, TIME, columns
from requited.sources.tables import AppendTable, Batch
from requited.streaming.clock import BEGINNING
from requited.streaming.recent_rows import RecentRows
from requited.streaming.runtime import StreamRun, start_foreach_batch

LATENCY = columns(delivery_id=LONG, match_id=TEXT, liked_at=TIME, latency_ms=LONG)
# Each event is a like, or a delivery carrying the join keys of its completing like. Likes have a null delivery id.
_EVENT_SCHEMA = columns(
    user_id=TEXT, target_id=TEXT, time=TIME, delivery_id=LONG, match_id=TEXT
)
_JOIN_KEYS = ("user_id", "target_id")


def _union_deliveries_and_likes(deliveries: DataFrame, swipes: DataFrame) -> DataFrame:
    delivery_events = deliveries.select(
        "user_b_id", "user_a_id", "received_at", "delivery_id", "match_id"
    ).toDF(*_EVENT_SCHEMA.names)
    like_events = swipes.filter(F.col("is_like") & has_both_ids()).select(
        *_JOIN_KEYS, F.col("ingest_time").alias("time")
    )
    return delivery_events.unionByName(like_events, allowMissingColumns=True)


def _join_latest_prior_like(events: DataFrame, lookback: timedelta) -> DataFrame:
    """As-of join deliveries to likes with a running maximum. A range join would be quadratic for hot keys."""
    is_like = F.col("delivery_id").isNull()
    with_like_time = events.withColumn(
        "like_time", F.when(is_like, F.col("time"))
    ).distinct()
    # Nulls sort first, so a like precedes deliveries with the same timestamp.
    joined = with_preceding_aggregates(
        with_like_time,
        ["time", "delivery_id"],
        period_index("time", MINUTE),
        {"liked_at": (F.max, "like_time")},
        _JOIN_KEYS,
    )
    elapsed_us = F.unix_micros("time") - F.unix_micros("liked_at")
    within_lookback = elapsed_us <= to_micros(lookback)
    return joined.filter(~is_like).select(
        "delivery_id",
        "match_id",
        F.when(within_lookback, F.col("liked_at")).alias("liked_at"),
        F.when(within_lookback, floor_div(elapsed_us, 1000)).alias("latency_ms"),
    )


class NotificationLatency:
    """Joins each delivery to user B's latest like of user A within the preceding ``lookback`` window.

    Both streams are time-ordered, but either may run ahead. A delivery's latency is emitted once the swipe stream has
    passed its timestamp, and a like is evicted once both streams are more than ``lookback`` past it.
    """

    def __init__(self, spark: SparkSession, location: str, lookback: timedelta = DAY):
        self.answered = AppendTable(spark, f"{location}/answered", LATENCY)
        self.events = RecentRows(spark, f"{location}/events", _EVENT_SCHEMA, "time")
        self._reach = lookback

    def start(
        self, deliveries: DataFrame, swipes: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        return start_foreach_batch(
            _union_deliveries_and_likes(deliveries, swipes), self._handle, run
        )

    def read(self) -> DataFrame:
        """Return all deliveries, joining pending ones to the likes seen so far. The streams must be stopped."""
        return self.answered.read().unionByName(
            _join_latest_prior_like(self._likes_and_unanswered(), self._reach)
        )

    def _likes_and_unanswered(self) -> DataFrame:
        like_clock_us = self.events.progress().get("like_clock", BEGINNING)
        return self.events.read().filter(
            F.col("delivery_id").isNull() | (F.unix_micros("time") >= like_clock_us)
        )

    def _handle(self, events: DataFrame, batch: Batch) -> None:
        if self.events.has(batch):
            return
        is_like = F.col("delivery_id").isNull()
        time_us = F.unix_micros("time")
        previous_progress = self.events.progress()
        clock_exprs = [
            F.greatest(
                F.max(F.when(condition, time_us)),
                F.lit(previous_progress.get(name, BEGINNING)),
            ).alias(name)
            for name, condition in (
                ("like_clock", is_like),
                ("delivery_clock", ~is_like),
            )
        ]
        clocks = events.agg(*clock_exprs).first().asDict()
        ready_events = events.unionByName(self._likes_and_unanswered()).filter(
            time_us < clocks["like_clock"]
        )
        join_candidates = prefilter_by_batch_keys(
            ready_events, ready_events.filter(~is_like), _JOIN_KEYS
        )
        self.answered.append(
            _join_latest_prior_like(join_candidates, self._reach), batch
        )
        self.events.advance(
            events, min(clocks.values()) - to_micros(self._reach), batch, **clocks
        )
