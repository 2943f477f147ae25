"""Tests for streaming jobs covering non-default micro-batch boundaries, failure recovery and state retention."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.times import DAY, EPOCH, HOUR, MINUTE, SECOND
from requited.operators.matching import latest_ingest_time
from requited.plans import dashboard, live, streams
from requited.session import temporary_settings
from requited.sources.inputs import read_input
from requited.sources.tables import AppendTable, Batch
from requited.streaming.counters import UserMatchCounters
from requited.streaming.dashboard import Dashboard
from requited.streaming.hot_keys import HotKeys
from requited.streaming.latency import NotificationLatency
from requited.streaming.matcher import LikeExpiry
from requited.streaming.replay import Replay
from requited.streaming.retries import RetryFilter
from requited.streaming.runtime import StreamRun, await_queries
from requited.streaming.sessions import Sessions
from requited.streaming.trending import TrendingTargets
from tests.helpers import (
    START,
    assert_equals_sql,
    assert_rows,
    delete_last_commit,
    make_df,
    stopped_before_commit,
)


def make_replay_splitting_ties(df, *order_by, segments=5):
    """Build an ordered replay whose batch boundaries can split rows with the same timestamp."""
    return Replay(df, F.row_number().over(Window.orderBy(*order_by)), segments)


def replay_with_injected_failure(replay, start_queries, table_name):
    """Run the replay, failing the second batch just before it commits to ``table_name`` and then retrying it."""
    for batch_index, _ in enumerate(replay.deliveries()):
        if batch_index == 1:
            with stopped_before_commit(table_name):
                await_queries(start_queries(replay.stream(), replay.run))
        await_queries(start_queries(replay.stream(), replay.run))


def get_time_span(df, time):
    min_time, max_time = df.agg(F.min(time), F.max(time)).first()
    return max_time - min_time


def test_like_expiry_is_independent_of_micro_batch_and_arrow_batch_boundaries(
    spark, awkward_dir
):
    requests = read_input(spark, awkward_dir, "swipe_requests")
    replay = make_replay_splitting_ties(
        requests, "ingest_time", "request_id", segments=4
    )
    expiry = LikeExpiry(spark, replay.output)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        replay_with_injected_failure(replay, expiry.start, "output")
    expired = expiry.expired_by(latest_ingest_time(requests), replay.run)
    assert_equals_sql(expired, live.LIKE_EXPIRY_STREAM_SQL, awkward_dir)


def test_reprocessed_batch_is_not_counted_twice(spark, awkward_dir):
    replay = Replay(
        read_input(spark, awkward_dir, "match_feed"),
        F.col("delivery_id"),
        min_segments=2,
    )
    counters = UserMatchCounters(spark, replay.output)
    for _ in replay.deliveries():
        await_queries(counters.start(replay.stream(), replay.run))
        delete_last_commit(replay.run.checkpoint)
        await_queries(counters.start(replay.stream(), replay.run))
    assert_equals_sql(
        counters.read(), streams.USER_MATCH_COUNTS_STREAM_SQL, awkward_dir
    )


def test_retry_filter_retains_only_last_hour_of_state(spark, awkward_dir):
    replay = make_replay_splitting_ties(
        read_input(spark, awkward_dir, "swipe_requests"), "ingest_time", "request_id"
    )
    retry_filter = RetryFilter(spark, replay.output)
    replay_with_injected_failure(replay, retry_filter.start, "seen")
    assert_equals_sql(retry_filter.read(), streams.SWIPE_DEDUP_STREAM_SQL, awkward_dir)
    assert get_time_span(retry_filter.seen.read(), "ingest_time") < HOUR


def test_sessions_close_as_the_stream_advances(spark, awkward_dir):
    replay = make_replay_splitting_ties(
        read_input(spark, awkward_dir, "swipe_requests"), "ingest_time", "request_id"
    )
    sessionizer = Sessions(spark, replay.output)
    replay_with_injected_failure(replay, sessionizer.start, "closed")
    assert_equals_sql(
        sessionizer.read(), streams.SWIPE_SESSIONS_STREAM_SQL, awkward_dir
    )
    assert get_time_span(sessionizer.open(), "end") <= 30 * MINUTE


def test_dashboard_handles_out_of_order_deliveries(spark, awkward_dir):
    replay = make_replay_splitting_ties(
        read_input(spark, awkward_dir, "match_feed"),
        F.desc("received_at"),
        "delivery_id",
    )
    dashboard_job = Dashboard(spark, replay.output)
    replay_with_injected_failure(replay, dashboard_job.start, "snapshot")
    assert_equals_sql(
        dashboard_job.read(), dashboard.LIVE_MATCH_STATS_STREAM_SQL, awkward_dir
    )
    assert_equals_sql(
        dashboard_job.chart(), dashboard.THROUGHPUT_HISTORY_SQL, awkward_dir
    )
    assert_equals_sql(dashboard_job.recent(), dashboard.RECENT_MATCHES_SQL, awkward_dir)
    assert_equals_sql(
        dashboard_job.velocity.read(), dashboard.MATCH_VELOCITY_STREAM_SQL, awkward_dir
    )


@pytest.mark.parametrize("leader", ["deliveries", "swipes"])
def test_latency_is_independent_of_stream_arrival_order(spark, awkward_dir, leader):
    deliveries = Replay(
        read_input(spark, awkward_dir, "match_feed"), F.unix_micros("received_at"), 2
    )
    swipes = make_replay_splitting_ties(
        read_input(spark, awkward_dir, "swipe_lake"), "ingest_time", segments=3
    )
    latency = NotificationLatency(spark, deliveries.output)
    for replay in (
        (deliveries, swipes) if leader == "deliveries" else (swipes, deliveries)
    ):
        replay.feed(
            lambda _: latency.start(
                deliveries.stream(), swipes.stream(), deliveries.run
            )
        )
    assert_equals_sql(
        latency.read(), streams.MATCH_LATENCY_JOIN_STREAM_SQL, awkward_dir
    )
    assert get_time_span(latency.events.read(), "time") < 2 * DAY


def test_trending_windows_are_written_as_they_close(spark, tmp_path):
    requests = AppendTable(spark, str(tmp_path / "requests"), schemas.SWIPE_REQUEST)
    run = StreamRun(str(tmp_path / "checkpoint"), every=None, state_partitions=2)
    trending = TrendingTargets(spark, str(tmp_path / "trending"), min_fans=2)
    first_batch = [("a", 0), ("a", 20), ("star", 20)]
    for likes in (first_batch, [("", 44), ("b", 300), ("d", 200)], [("c", 359)]):
        rows = [
            (0, user, "star", True, 0, START + minutes * MINUTE + SECOND)
            for user, minutes in likes
        ]
        requests.append(make_df(spark, schemas.SWIPE_REQUEST, rows))
        await_queries(trending.start(requests.stream(), run))

    closed_windows = [
        (START - 15 * MINUTE, "star", 2, 3),
        (START, "star", 2, 3),
        (START + 15 * MINUTE, "star", 2, 2),
    ]
    assert_rows(trending.read(), closed_windows)
    assert_rows(
        trending.with_open_windows(),
        [*closed_windows, (START + 5 * HOUR, "star", 2, 2)],
    )


def test_late_like_updates_closed_window_or_is_quarantined(spark, tmp_path):
    requests = AppendTable(spark, str(tmp_path / "requests"), schemas.SWIPE_REQUEST)
    start = EPOCH - 100 * DAY
    trending = TrendingTargets(
        spark, str(tmp_path / "trending"), min_fans=2, slide=HOUR
    )
    for user, days in [
        ("a", 0),
        ("wrong clock", 365),
        ("b", 7),
        ("c", 8),
        ("late", 0),
        ("too late", -20),
    ]:
        requests.append(
            make_df(
                spark,
                schemas.SWIPE_REQUEST,
                [(0, user, "star", True, 0, start + days * DAY)],
            )
        )
    await_queries(
        trending.start(
            requests.stream(max_bytes=1),
            StreamRun(str(tmp_path / "checkpoint"), every=None),
        )
    )
    assert_rows(trending.read(), [(start, "star", 2, 2)])
    assert_rows(trending.too_late.read().select("user_id"), [("too late",)])


def test_hot_key_estimates_stay_within_error_bound_with_few_counters(spark, tmp_path):
    exact_counts, num_counters = Counter(), 9
    for batch_id in range(4):
        users = (
            ["steady"] * 30
            + [f"burst {batch_id}"] * 50
            + [f"user {batch_id} {n % 40}" for n in range(120)]
        )
        exact_counts.update(users)
        batch_df = make_df(spark, schemas.SWIPE, [{"user_id": user} for user in users])
        for _ in range(2):
            hot_keys = HotKeys(spark, str(tmp_path), num_counters)
            hot_keys.add(batch_df, Batch("stream", batch_id))
        assert hot_keys.summary.read().count() <= num_counters

    estimates = {row.key_id: row for row in hot_keys.read(share=0.15).collect()}
    assert estimates["steady"].total_rows == 800
    assert all(
        0 < exact_counts[key] - row.estimated_swipes <= 800 / (num_counters + 1)
        for key, row in estimates.items()
    )
