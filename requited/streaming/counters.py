"""Persistent streaming counters that tolerate out-of-order data.

Each micro-batch is aggregated and merged into the stored table exactly once. There is no watermark, so a row counts
towards its own day, hour or second however late it arrives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from requited.functions.pairs import has_both_ids
from requited.operators.enrichment import UserDimension
from requited.operators.rates import match_velocity
from requited.operators.records import decode_swipes
from requited.operators.trends import counts_by_client_hour, daily_trends
from requited.schemas import FLAG, LONG, TEXT, TIME, columns
from requited.sources.tables import Batch, UpsertTable
from requited.streaming.runtime import (
    StreamRun,
    start_foreach_batch,
    start_stateful_query,
)


class Counters:
    """An upsert table paired with the transform that computes its updates from input rows."""

    def __init__(self, table: UpsertTable, changes: Callable[[DataFrame], DataFrame]):
        self.table = table
        self._changes = changes

    def add(self, df: DataFrame, batch: Batch) -> None:
        """Merge a batch into the counters, skipping it if it was already committed."""
        self.table.upsert(self._changes(df), batch)

    def load_history(self, df: DataFrame) -> None:
        """Backfill the counters with rows that predate the stream. The backfill is applied only once."""
        self.add(df, Batch("history", 0))

    def start(self, df: DataFrame, run: StreamRun) -> StreamingQuery:
        return start_foreach_batch(df, self.add, run)

    def read(self) -> DataFrame:
        return self.table.read()


def _create_sum_table(
    spark: SparkSession, location: str, keys: StructType, *count_cols: str
) -> UpsertTable:
    schema = columns(keys, **dict.fromkeys(count_cols, LONG))
    return UpsertTable(
        spark,
        location,
        schema,
        keys.names,
        lambda: [F.sum(name).alias(name) for name in count_cols],
    )


def velocity_counters(spark: SparkSession, location: str) -> Counters:
    """Create counters of deliveries per second, by receipt time."""
    return Counters(
        _create_sum_table(spark, location, columns(second_start=TIME), "matches"),
        match_velocity,
    )


def trend_counters(
    spark: SparkSession, location: str, users: UserDimension
) -> Counters:
    """Create daily trend counters that consume raw swipe log records."""
    keys = columns(swipe_date=TIME, region=TEXT, subscription_tier=TEXT)
    table = _create_sum_table(spark, location, keys, "total_swipes", "total_likes")
    return Counters(
        table, lambda records: daily_trends(users.enrich(decode_swipes(records)))
    )


def client_hour_counters(spark: SparkSession, location: str) -> Counters:
    """Create counters of swipes per hour of client event time, updated as late uploads arrive."""
    table = _create_sum_table(
        spark, location, columns(event_hour=TIME), "swipes", "likes", "late_swipes"
    )
    return Counters(table, counts_by_client_hour)


def latest_decisions(spark: SparkSession, location: str) -> Counters:
    """Track the latest decision per (user, target) by ``ingest_time``, not arrival order. Ties resolve to a like."""

    def to_decision_updates(swipes: DataFrame) -> DataFrame:
        return swipes.filter(has_both_ids() & F.col("is_like").isNotNull()).withColumns(
            {
                "first_swipe_at": F.col("ingest_time"),
                "last_swipe_at": F.col("ingest_time"),
                "swipes": F.lit(1),
            }
        )

    def merge_exprs() -> list[Column]:
        # Pack the timestamp and decision into one long so the buffer stays fixed-size and Spark uses hash aggregation.
        ordering_key = F.unix_micros("last_swipe_at") * 2 + F.col("is_like").cast("int")
        return [
            F.max_by("is_like", ordering_key).alias("is_like"),
            F.min("first_swipe_at").alias("first_swipe_at"),
            F.max("last_swipe_at").alias("last_swipe_at"),
            F.sum("swipes").alias("swipes"),
        ]

    schema = columns(
        user_id=TEXT,
        target_id=TEXT,
        is_like=FLAG,
        first_swipe_at=TIME,
        last_swipe_at=TIME,
        swipes=LONG,
    )
    return Counters(
        UpsertTable(spark, location, schema, ("user_id", "target_id"), merge_exprs),
        to_decision_updates,
    )


class UserMatchCounters:
    """Counts distinct matches per user under at-least-once delivery.

    A redelivery can arrive arbitrarily late, so the deduplication state retains every (user, match) already counted.
    That composite key also avoids skew by spreading a popular user across all partitions.
    """

    _SCHEMA = columns(
        user_id=TEXT,
        matches=LONG,
        liked_first=LONG,
        first_match_timestamp=LONG,
        last_match_timestamp=LONG,
    )

    def __init__(self, spark: SparkSession, location: str):
        self.table = UpsertTable(
            spark, location, self._SCHEMA, ["user_id"], self._merge
        )

    @staticmethod
    def _merge() -> list[Column]:
        return [
            F.sum("matches").alias("matches"),
            F.sum("liked_first").alias("liked_first"),
            F.min("first_match_timestamp").alias("first_match_timestamp"),
            F.max("last_match_timestamp").alias("last_match_timestamp"),
        ]

    def start(self, deliveries: DataFrame, run: StreamRun) -> StreamingQuery:
        def counter_key(user_col: str, counter_name: str) -> Column:
            return F.struct(
                F.col(user_col).alias("user_id"), F.lit(counter_name).alias("counter")
            )

        counter_keys = F.array(
            counter_key("user_a_id", "matches"),
            counter_key("user_b_id", "matches"),
            counter_key("user_a_id", "liked_first"),
        )
        deduplicated = deliveries.select(
            "match_id", F.inline(counter_keys)
        ).dropDuplicates()
        increments = [
            (F.col("counter") == name).cast("int").alias(name)
            for name in ("matches", "liked_first")
        ]
        counts = deduplicated.select("user_id", *increments)
        timestamps = deliveries.select(
            F.explode(F.array("user_a_id", "user_b_id")).alias("user_id"),
            F.col("match_timestamp").alias("first_match_timestamp"),
            F.col("match_timestamp").alias("last_match_timestamp"),
        )
        return start_stateful_query(
            counts.unionByName(timestamps, allowMissingColumns=True),
            self.table.upsert,
            run,
        )

    def read(self) -> DataFrame:
        return self.table.read()
