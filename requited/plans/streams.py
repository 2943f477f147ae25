"""Streaming analytics on swipes and matches."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requited.operators.enrichment import UserDimension
from requited.plans.sql_parts import INGESTED_SWIPES, fan_out_sql, daily_trends_sql
from requited.sources.inputs import read_input
from requited.streaming import counters
from requited.streaming.hot_keys import HotKeys
from requited.streaming.latency import NotificationLatency
from requited.streaming.replay import Replay
from requited.streaming.retries import RetryFilter
from requited.streaming.runtime import StreamJob, await_queries
from requited.streaming.sessions import Sessions
from requited.streaming.trending import TrendingTargets


def _requests_by_time(spark: SparkSession, sf_dir: str) -> Replay:
    return Replay(
        read_input(spark, sf_dir, "swipe_requests"), F.unix_micros("ingest_time")
    )


def _run_and_read(job: StreamJob, replay: Replay) -> DataFrame:
    replay.feed(lambda stream: job.start(stream, replay.run))
    return job.read()


def daily_trends_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update a materialized daily trends table from the swipe log.

    The table stays current without scanning the lake, and late records update the day they belong to.
    """
    replay = Replay(read_input(spark, sf_dir, "swipe_log"), F.col("log_offset"))
    users = UserDimension(lambda: read_input(spark, sf_dir, "user_dim"))
    return _run_and_read(counters.trend_counters(spark, replay.output, users), replay)


DAILY_TRENDS_STREAM_SQL = (
    f"WITH RECURSIVE {INGESTED_SWIPES} {daily_trends_sql('ingested')}"
)


def swipe_dedup_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate requests by dropping client retries that arrive less than an hour after the previous attempt."""
    replay = _requests_by_time(spark, sf_dir)
    return _run_and_read(RetryFilter(spark, replay.output), replay)


SWIPE_DEDUP_STREAM_SQL = """
SELECT * FROM swipe_requests
QUALIFY (ingest_time - INTERVAL 1 HOUR < lag(ingest_time) OVER (
    PARTITION BY user_id, target_id, is_like, event_timestamp ORDER BY ingest_time, request_id)) IS NOT TRUE
"""


def user_match_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running match counts per user, ignoring duplicate deliveries."""
    replay = Replay(read_input(spark, sf_dir, "match_feed"), F.col("delivery_id"))
    return _run_and_read(counters.UserMatchCounters(spark, replay.output), replay)


USER_MATCH_COUNTS_STREAM_SQL = f"""
SELECT owner_id AS user_id, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (side = 'a') AS liked_first,
       min(match_timestamp) AS first_match_timestamp, max(match_timestamp) AS last_match_timestamp
FROM {fan_out_sql("match_feed")} GROUP BY owner_id
"""


def trending_targets_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find targets liked by at least ten distinct users in a one-hour window that slides every 15 minutes.

    Includes open windows so that spikes can be detected while in progress.
    """
    replay = _requests_by_time(spark, sf_dir)
    trending = TrendingTargets(spark, replay.output)
    replay.feed(lambda swipes: trending.start(swipes, replay.run))
    return trending.with_open_windows()


TRENDING_TARGETS_STREAM_SQL = """
SELECT window_start, target_id, count(DISTINCT user_id) AS fans, count(*) AS likes
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ingest_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM swipe_requests WHERE is_like AND user_id <> target_id)
GROUP BY ALL HAVING fans >= 10
"""


def swipe_sessions_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's swipes, closing a session after more than 30 minutes of inactivity."""
    replay = _requests_by_time(spark, sf_dir)
    return _run_and_read(Sessions(spark, replay.output), replay)


SWIPE_SESSIONS_STREAM_SQL = """
SELECT user_id, min(ingest_time) AS session_start, max(ingest_time) AS session_end, count(*) AS swipes,
       count(*) FILTER (is_like) AS likes, count(DISTINCT target_id) AS targets
FROM (SELECT *, count(*) FILTER (ingest_time > previous + INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY ingest_time) AS session
      FROM (SELECT *, lag(ingest_time) OVER (PARTITION BY user_id ORDER BY ingest_time) AS previous
            FROM swipe_requests WHERE user_id IS NOT NULL))
GROUP BY user_id, session
"""


def latest_decision_upsert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap the latest decision per user and target from the lake, then upsert from the request stream."""
    replay = Replay(read_input(spark, sf_dir, "swipe_requests"), F.col("request_id"))
    decisions = counters.latest_decisions(spark, replay.output)
    decisions.load_history(read_input(spark, sf_dir, "swipe_lake"))
    return _run_and_read(decisions, replay)


LATEST_DECISION_UPSERT_STREAM_SQL = """
SELECT user_id, target_id, last(is_like ORDER BY ingest_time, is_like) AS is_like, min(ingest_time) AS first_swipe_at,
       max(ingest_time) AS last_swipe_at, count(*) AS swipes
FROM (SELECT * FROM swipe_lake UNION ALL BY NAME SELECT * FROM swipe_requests)
WHERE user_id IS NOT NULL AND target_id IS NOT NULL AND is_like IS NOT NULL
GROUP BY user_id, target_id
"""


def match_latency_join_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each notification to its triggering like and compute the user-perceived latency.

    The triggering like is user B's latest like of user A in the 24 hours before the notification.
    """
    lake = read_input(spark, sf_dir, "swipe_lake").select(
        "user_id", "target_id", "is_like", "ingest_time"
    )
    swipe_replay = Replay(lake, F.unix_micros("ingest_time"))
    feed_replay = Replay(
        read_input(spark, sf_dir, "match_feed"),
        F.unix_micros("received_at"),
        swipe_replay.segments,
    )
    latency_job = NotificationLatency(spark, feed_replay.output)
    for _ in zip_longest(feed_replay.deliveries(), swipe_replay.deliveries()):
        await_queries(
            latency_job.start(
                feed_replay.stream(), swipe_replay.stream(), feed_replay.run
            )
        )
    return latency_job.read()


MATCH_LATENCY_JOIN_STREAM_SQL = """
SELECT delivery_id, match_id, max(ingest_time) AS liked_at,
       (epoch_us(received_at) - epoch_us(liked_at)) // 1000 AS latency_ms
FROM match_feed LEFT JOIN (SELECT * FROM swipe_lake WHERE is_like)
  ON user_id = user_b_id AND target_id = user_a_id
 AND ingest_time BETWEEN received_at - INTERVAL 24 HOUR AND received_at
GROUP BY delivery_id, match_id, received_at
"""


def late_swipe_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count swipes per hour of client event time, updating the counts as late data arrives."""
    replay = Replay(read_input(spark, sf_dir, "swipe_requests"), F.col("request_id"))
    return _run_and_read(counters.client_hour_counters(spark, replay.output), replay)


LATE_SWIPE_COUNTS_STREAM_SQL = """
SELECT event_hour, count(*) AS swipes, count(*) FILTER (is_like) AS likes,
       count(*) FILTER (ingest_time >= event_hour + INTERVAL 70 MINUTE) AS late_swipes
FROM (SELECT *, CASE WHEN event_timestamp BETWEEN 1000000000000 AND epoch_us(ingest_time) // 1000 + 300000
                     THEN to_timestamp(event_timestamp // 3600000 * 3600) END AS event_hour
      FROM swipe_requests)
GROUP BY event_hour
"""


def hot_keys_approx_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find swipers and targets that account for roughly 1% or more of all requests, using a fixed-size sketch.

    These hot keys cause data skew in the other jobs.
    """
    replay = Replay(read_input(spark, sf_dir, "swipe_requests"), F.col("request_id"))
    return _run_and_read(HotKeys(spark, replay.output), replay)
