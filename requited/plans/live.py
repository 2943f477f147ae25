"""Live pipeline jobs for the streaming matcher and its downstream consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requited.operators.matching import latest_ingest_time
from requited.operators.ordering import sort_with_sequence_id
from requited.operators.records import decode_swipes
from requited.plans.sql_parts import (
    DECODED_MATCHES,
    DECODED_SWIPES,
    REQUEST_WAITS,
    fan_out_sql,
    replay_likes_sql,
)
from requited.sources.inputs import read_input
from requited.sources.logs import EARLIEST, MATCH_TOPIC, MAX_BATCH_RECORDS, SWIPE_TOPIC
from requited.sources.warehouse import Warehouse
from requited.streaming.arrival_matcher import (
    ARRIVAL_ORDER,
    ArrivalMatcher,
    with_arrival_times,
)
from requited.streaming.consumers import read_notifications, start_match_consumer
from requited.streaming.end_to_end import run_live_pipeline
from requited.streaming.matcher import (
    LikeExpiry,
    publish_match_stream,
    read_published_matches,
    start_matcher,
    read_pending_likes,
)
from requited.streaming.replay import Replay, get_offset_arrival_order
from requited.streaming.resequencer import Resequencer
from requited.streaming.runtime import await_queries
from requited.streaming.wait_state import WaitPolicy

_LOG_ORDER = "log_partition, log_offset"


def _matcher_replay(
    rows: DataFrame, arrival_order: Column, min_segments: int = 3
) -> Replay:
    """Build a replay with batches small enough for the matcher regardless of data skew."""
    return Replay(rows, arrival_order, min_segments, MAX_BATCH_RECORDS)


def match_detection_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming matcher over the swipe log and return the published matches.

    Pending likes remain in the state store until they match or expire. Undecodable records are quarantined.
    """
    replay = _matcher_replay(
        read_input(spark, sf_dir, "swipe_log"), F.unix_micros("log_time")
    )
    warehouse = Warehouse.fresh(spark, swipe_log=replay.as_log(SWIPE_TOPIC))
    source = warehouse.swipe_log
    sink = warehouse.match_log
    quarantine = warehouse.quarantine("matcher")
    replay.feed(
        lambda _: start_matcher(
            source, sink, replay.run, EARLIEST, quarantine=quarantine
        )
    )
    return read_published_matches(sink).drop("matched_at")


MATCH_DETECTION_STREAM_SQL = f"""
WITH RECURSIVE {DECODED_SWIPES}, {replay_likes_sql("steps", "decoded_swipes", _LOG_ORDER)}
SELECT log_partition, log_offset, target_id AS user_a_id, user_id AS user_b_id, us // 1000 AS match_timestamp,
       concat_ws('.', log_partition, log_offset, sha256(concat_ws(':', length(lo), lo, hi, us))[:16]) AS match_id
FROM steps WHERE outcome = 'matched'
"""


def lossless_matching_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match swipe log records in arrival order and return the outcome of each like.

    Pending likes also expire by arrival time, so a like is processed no matter how old its own timestamp is.
    """
    records = sort_with_sequence_id(
        with_arrival_times(read_input(spark, sf_dir, "swipe_log")), ARRIVAL_ORDER
    )
    replay = _matcher_replay(records, F.col("_serial"), min_segments=2)
    matcher = ArrivalMatcher(Warehouse.fresh(spark))
    replay.feed(lambda stream: matcher.start(stream, replay.run))
    return matcher.read()


LOSSLESS_MATCHING_STREAM_SQL = f"""
WITH RECURSIVE {DECODED_SWIPES},
arrivals AS (
    SELECT * REPLACE (max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset) AS ingest_time)
    FROM decoded_swipes
), {replay_likes_sql("steps", "arrivals", _LOG_ORDER)}
SELECT log_partition, log_offset, user_id, target_id, ingest_time AS arrived_at, outcome,
       ingest_time - to_microseconds(us - wait_us) AS waiting_since
FROM steps
"""


def out_of_order_matching_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder likes by timestamp before matching, to handle log partitions that advance at different rates.

    A record more than ten minutes behind the latest timestamp seen in its partition is quarantined as late.
    """
    records = read_input(spark, sf_dir, "swipe_log")
    arrival_order, partitions = get_offset_arrival_order(records)
    replay = _matcher_replay(records, arrival_order)
    warehouse = Warehouse.fresh(spark)
    resequencer = Resequencer(
        spark,
        warehouse.table_location("likes"),
        partitions,
        warehouse.quarantine("matcher"),
    )
    for is_last in replay.deliveries():
        await_queries(
            resequencer.start(replay.stream(), replay.run.part("resequencer"))
        )
        if is_last:
            resequencer.close()
        likes = resequencer.ordered.stream()
        await_queries(
            publish_match_stream(likes, warehouse.match_log, replay.run.part("matcher"))
        )
    return read_published_matches(warehouse.match_log).drop(
        "match_timestamp", "match_id"
    )


OUT_OF_ORDER_MATCHING_STREAM_SQL = f"""
WITH RECURSIVE {DECODED_SWIPES},
timely AS (
    SELECT * FROM decoded_swipes
    QUALIFY log_time >= max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset) - INTERVAL 10 MINUTE
), {replay_likes_sql("steps", "timely", _LOG_ORDER)}
SELECT log_partition, log_offset, log_time AS matched_at, target_id AS user_a_id, user_id AS user_b_id
FROM steps WHERE outcome = 'matched'
"""


def like_expiry_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return likes that expired unmatched as of the latest request.

    Each is emitted when stream time passes its expiry time, even if the pair has no further swipes.
    """
    requests = read_input(spark, sf_dir, "swipe_requests")
    replay = _matcher_replay(requests, F.unix_micros("ingest_time"))
    expiry = LikeExpiry(spark, replay.output)
    replay.feed(lambda stream: expiry.start(stream, replay.run))
    return expiry.expired_by(latest_ingest_time(requests), replay.run)


LIKE_EXPIRY_STREAM_SQL = f"""
WITH RECURSIVE {REQUEST_WAITS}
SELECT request_id, waiter AS waiting_user_id, awaited AS awaited_user_id, deadline AS expired_at,
       repeats AS repeat_likes
FROM waits WHERE reply_id IS NULL AND deadline <= (SELECT max(ingest_time) FROM swipe_requests)
"""


def live_pending_likes_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming matcher over the swipe log and read pending likes directly from its state store."""
    records = read_input(spark, sf_dir, "swipe_log")
    replay = _matcher_replay(records, F.unix_micros("log_time"))
    sink = Warehouse.fresh(spark).match_log
    replay.feed(
        lambda stream: publish_match_stream(decode_swipes(stream), sink, replay.run)
    )
    return read_pending_likes(
        spark, replay.run, WaitPolicy(), records.agg(F.max("log_time")).scalar()
    )


LIVE_PENDING_LIKES_STREAM_SQL = f"""
WITH RECURSIVE {DECODED_SWIPES}, {replay_likes_sql("steps", "decoded_swipes", _LOG_ORDER)}
SELECT log_partition, log_offset, user_id AS waiting_user_id, target_id AS awaited_user_id,
       log_time AS waiting_since, log_time + INTERVAL 360 HOUR AS expires_at
FROM steps ANTI JOIN (SELECT * FROM steps WHERE outcome = 'matched') USING (lo, hi, wait_no)
WHERE outcome = 'stored' AND expires_at > (SELECT max(log_time) FROM swipe_log)
"""


def timeline_upsert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the timeline from backup, upsert the match log into it, and return the result.

    Each match upserts one item per user, with last-write-wins semantics for each key.
    """
    replay = Replay(read_input(spark, sf_dir, "match_log"), F.unix_micros("log_time"))
    warehouse = Warehouse.fresh(spark, match_log=replay.as_log(MATCH_TOPIC))
    warehouse.timeline.restore(read_input(spark, sf_dir, "match_timeline"))
    replay.feed(lambda _: start_match_consumer(warehouse, every=None))
    return warehouse.timeline.items()


TIMELINE_UPSERT_STREAM_SQL = f"""
WITH {DECODED_MATCHES}
SELECT pk, sk, partner_id, match_id
FROM (SELECT * FROM match_timeline UNION ALL BY NAME SELECT * FROM {fan_out_sql("decoded_matches")} WHERE reason IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY pk, sk ORDER BY log_time DESC NULLS LAST, log_partition DESC, log_offset DESC) = 1
"""


def match_notification_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume the match log and return the notifications emitted after the timeline writes.

    Users are notified only once the match is visible in their timeline.
    """
    replay = Replay(read_input(spark, sf_dir, "match_log"), F.unix_micros("log_time"))
    warehouse = Warehouse.fresh(spark, match_log=replay.as_log(MATCH_TOPIC))
    replay.feed(lambda _: start_match_consumer(warehouse, every=None))
    notifications = read_notifications(warehouse.notifications)
    return notifications.withColumnsRenamed(
        {"user_a_id": "user_a", "user_b_id": "user_b"}
    )


MATCH_NOTIFICATION_STREAM_SQL = f"""
WITH {DECODED_MATCHES}
SELECT log_partition, log_offset, user_a_id AS user_a, user_b_id AS user_b, match_id, match_timestamp
FROM decoded_matches WHERE reason IS NULL
"""


def swipe_to_timeline_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run swipe requests through the full live pipeline and return the resulting timeline."""
    requests = read_input(spark, sf_dir, "swipe_requests")
    replay = _matcher_replay(requests, F.unix_micros("ingest_time"), min_segments=2)
    warehouse = Warehouse.fresh(spark, swipe_log=replay.onward_log(SWIPE_TOPIC))
    for _ in replay.deliveries():
        run_live_pipeline(warehouse, replay.stream(), replay.run)
    return warehouse.timeline.items()


# Omit match_id because it depends on the swipe log partition and offset assigned to each record at ingestion.
SWIPE_TO_TIMELINE_END_TO_END_SQL = f"""
WITH RECURSIVE sent AS (
    SELECT * REPLACE (coalesce(user_id, '') AS user_id, coalesce(target_id, '') AS target_id) FROM swipe_requests
), {replay_likes_sql("steps", "sent")},
matches AS (
    SELECT target_id AS user_a_id, user_id AS user_b_id, us // 1000 AS match_timestamp, us, request_id
    FROM steps WHERE outcome = 'matched'
)
SELECT pk, sk, partner_id FROM {fan_out_sql("matches")}
QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY us DESC, request_id DESC) = 1
"""
