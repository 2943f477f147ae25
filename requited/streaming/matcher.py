"""Streaming jobs for live matching and for likes that expire unmatched."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.functions.pairs import match_id, recipient, sender
from requited.functions.times import HOUR, to_micros
from requited.operators.records import (
    decode_matches,
    decode_swipes,
    encode_matches,
    is_valid,
    filter_rejected,
)
from requited.schemas import LONG, TEXT, TIME, columns
from requited.sources.logs import LATEST, Log
from requited.sources.tables import AppendTable, Batch
from requited.streaming.runtime import StreamRun, start_stateful_query
from requited.streaming.wait_state import (
    EXPIRED,
    LIKE_OUTCOMES,
    MATCHED,
    WaitPolicy,
    read_stored_waits,
    build_wait_events,
)

EXPIRED_LIKE = columns(
    request_id=LONG,
    waiting_user_id=TEXT,
    awaited_user_id=TEXT,
    expired_at=TIME,
    repeat_likes=LONG,
)


def _extract_matches(events: DataFrame) -> DataFrame:
    """Extract matches from wait events, each with the log position of its completing like.

    The match id combines that position with a digest of the like. It is stable across restarts, and traces a
    published match back to its source record.
    """
    digest = F.substring(match_id("liked_us"), 1, 16)
    return events.filter(F.col("event") == MATCHED).select(
        F.concat_ws(".", "log_partition", "log_offset", digest).alias("match_id"),
        recipient().alias("user_a_id"),
        sender().alias("user_b_id"),
        F.unix_millis(F.timestamp_micros("liked_us")).alias("match_timestamp"),
        F.timestamp_micros("liked_us").alias("matched_at"),
        "origin_id",
    )


def _extract_rejects(events: DataFrame) -> DataFrame:
    log_columns = {
        "log_partition": F.col("log_partition").cast("int"),
        "log_time": F.timestamp_micros("liked_us"),
    }
    records = events.filter(~F.col("event").isin(*LIKE_OUTCOMES, EXPIRED)).withColumns(
        log_columns
    )
    return filter_rejected(records.withColumnRenamed("event", "reason"), "swipe_log")


def publish_events(
    events: DataFrame, batch: Batch, sink: Log, quarantine: AppendTable | None
) -> None:
    """Publish the matches in a batch of wait events to ``sink``, and append rejected records to ``quarantine``."""
    sink.publish(
        encode_matches(_extract_matches(events), "matched_at", "origin_id"), batch
    )
    if quarantine is not None:
        quarantine.append(_extract_rejects(events).hint("rebalance"), batch)


def publish_match_stream(
    swipes: DataFrame,
    sink: Log,
    run: StreamRun,
    policy: WaitPolicy = WaitPolicy(),
    quarantine: AppendTable | None = None,
) -> StreamingQuery:
    """Start a query over decoded swipes that writes matches to ``sink`` and rejected records to ``quarantine``."""
    write_batch = partial(publish_events, sink=sink, quarantine=quarantine)
    return start_stateful_query(
        build_wait_events(swipes, "log_time", policy, run, expiries=False),
        write_batch,
        run,
    )


def start_matcher(
    source: Log,
    sink: Log,
    run: StreamRun,
    start: str = LATEST,
    policy: WaitPolicy = WaitPolicy(),
    quarantine: AppendTable | None = None,
) -> StreamingQuery:
    """Find mutual likes in the swipe log and publish them to the match log.

    Malformed records go to ``quarantine``. Without one, the matcher fails on the first malformed record.
    """
    swipes = decode_swipes(
        source.subscribe(run.checkpoint, start), strict=quarantine is None
    )
    return publish_match_stream(swipes, sink, run, policy, quarantine)


def read_published_matches(log: Log) -> DataFrame:
    """Read the published matches, parsing each one's swipe log partition and offset from its match id."""
    id_parts = F.split("match_id", r"\.")
    return (
        decode_matches(log.read())
        .filter(is_valid())
        .select(
            F.get(id_parts, 0).try_cast("int").alias("log_partition"),
            F.get(id_parts, 1).try_cast("bigint").alias("log_offset"),
            F.col("log_time").alias("matched_at"),
            "user_a_id",
            "user_b_id",
            "match_timestamp",
            "match_id",
        )
    )


def read_pending_likes(
    spark: SparkSession, run: StreamRun, policy: WaitPolicy, as_of: Column
) -> DataFrame:
    """Read the likes still pending at ``as_of`` from a matcher's checkpoint, with their log positions."""
    expires_at = F.timestamp_micros(F.col("liked_us") + to_micros(policy.lifetime))
    return (
        read_stored_waits(spark, run)
        .filter(expires_at > as_of)
        .select(
            F.col("log_partition").cast("int"),
            "log_offset",
            sender().alias("waiting_user_id"),
            recipient().alias("awaited_user_id"),
            F.timestamp_micros("liked_us").alias("waiting_since"),
            expires_at.alias("expires_at"),
        )
    )


def _to_expired_likes(likes: DataFrame, lifetime: timedelta) -> DataFrame:
    return likes.select(
        F.col("origin_id").alias("request_id"),
        sender().alias("waiting_user_id"),
        recipient().alias("awaited_user_id"),
        F.timestamp_micros(F.col("liked_us") + to_micros(lifetime)).alias("expired_at"),
        F.col("repeats").alias("repeat_likes"),
    )


class LikeExpiry:
    """Records an expired like and evicts its state once the stream clock passes its expiry plus the grace period."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        policy: WaitPolicy = WaitPolicy(grace=HOUR),
    ):
        self.expiries = AppendTable(spark, location, EXPIRED_LIKE)
        self.policy = policy

    def start(self, requests: DataFrame, run: StreamRun) -> StreamingQuery:
        swipes = requests.withColumnRenamed("request_id", "origin_id")
        events = build_wait_events(swipes, "ingest_time", self.policy, run)
        expired = _to_expired_likes(
            events.filter(F.col("event") == EXPIRED), self.policy.lifetime
        )
        return start_stateful_query(expired, self.expiries.append, run)

    def read(self) -> DataFrame:
        return self.expiries.read()

    def expired_by(self, as_of: Column, run: StreamRun) -> DataFrame:
        """Return likes expired by ``as_of``, including those still in the grace period. The stream must be stopped."""
        pending = _to_expired_likes(
            read_stored_waits(self.expiries.spark, run), self.policy.lifetime
        )
        return self.expiries.read().unionByName(
            pending.filter(F.col("expired_at") <= as_of)
        )
