"""Jobs that compute live and historical dashboard metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requited.functions.times import MINUTE
from requited.operators import rates
from requited.operators.outages import find_outages
from requited.sources.inputs import read_input
from requited.streaming.counters import velocity_counters
from requited.streaming.dashboard import Dashboard
from requited.streaming.replay import Replay


def match_velocity_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the notification stream into a persisted time series of matches received per second."""
    replay = Replay(read_input(spark, sf_dir, "match_feed"), F.col("delivery_id"))
    counters = velocity_counters(spark, replay.output)
    replay.feed(lambda deliveries: counters.start(deliveries, replay.run))
    return counters.read()


MATCH_VELOCITY_STREAM_SQL = """
SELECT date_trunc('second', received_at) AS second_start, count(*) AS matches FROM match_feed GROUP BY 1
"""


def live_match_stats_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest dashboard snapshot of total matches, current rate and peak rate."""
    replay = Replay(read_input(spark, sf_dir, "match_feed"), F.col("delivery_id"))
    dashboard = Dashboard(spark, replay.output)
    replay.feed(lambda deliveries: dashboard.start(deliveries, replay.run))
    return dashboard.read()


LIVE_MATCH_STATS_STREAM_SQL = f"""
SELECT coalesce(sum(matches), 0)::BIGINT AS total_matches, max(second_start) AS current_second,
       coalesce(arg_max(matches, second_start), 0) AS matches_per_second, coalesce(max(matches), 0) AS peak_rate,
       first(second_start ORDER BY matches DESC, second_start) AS peak_second
FROM ({MATCH_VELOCITY_STREAM_SQL})
"""


def running_match_peak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running total and running peak rate for each second in which a match arrived.

    This reconstructs the dashboard counters from historical data.
    """
    return rates.running_peak(
        rates.match_velocity(read_input(spark, sf_dir, "match_feed"))
    )


RUNNING_MATCH_PEAK_SQL = f"""
SELECT *, (sum(matches) OVER so_far)::BIGINT AS total_matches, max(matches) OVER so_far AS peak_rate,
       matches > coalesce(max(matches) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS is_new_peak
FROM ({MATCH_VELOCITY_STREAM_SQL})
WINDOW so_far AS (ORDER BY second_start)
"""


def throughput_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last 60 per-second match counts for the throughput chart.

    Seconds with no matches are zero-filled.
    """
    return rates.rate_chart(
        rates.match_velocity(read_input(spark, sf_dir, "match_feed"))
    )


THROUGHPUT_HISTORY_SQL = f"""
WITH velocity AS ({MATCH_VELOCITY_STREAM_SQL}),
points AS (SELECT unnest(range(1, 61)) AS point_no, max(second_start) AS latest FROM velocity HAVING count(*) > 0)
SELECT point_no::INT AS point_no, second_start, coalesce(matches, 0) AS matches
FROM (SELECT point_no, latest - to_seconds(60 - point_no) AS second_start FROM points)
LEFT JOIN velocity USING (second_start)
"""


def recent_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most recently received matches, newest first."""
    return rates.recent_deliveries(read_input(spark, sf_dir, "match_feed"))


RECENT_MATCHES_SQL = """
SELECT (row_number() OVER (ORDER BY received_at DESC, delivery_id DESC))::INT AS list_no, *,
       strftime(epoch_ms(match_timestamp % 86400000 + 86400000), '%H:%M:%S') AS time_label
FROM match_feed QUALIFY list_no <= 50
"""


def swipe_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute requests per second, with the running total and cumulative mean rate."""
    return rates.swipe_throughput(read_input(spark, sf_dir, "swipe_requests"))


SWIPE_THROUGHPUT_SQL = """
SELECT *, (sum(swipes) OVER (ORDER BY second_start))::BIGINT AS total_swipes,
       date_diff('second', min(second_start) OVER (), second_start) + 1 AS elapsed_seconds,
       total_swipes / elapsed_seconds AS mean_rate, total_swipes // elapsed_seconds AS whole_rate
FROM (SELECT date_trunc('second', ingest_time) AS second_start, count(*) AS swipes FROM swipe_requests GROUP BY 1)
"""


def notification_outages(
    spark: SparkSession, sf_dir: str, allowed_delay: timedelta = MINUTE
) -> DataFrame:
    """Find intervals when match notifications were overdue, with the peak backlog and affected user count."""
    return find_outages(read_input(spark, sf_dir, "match_feed"), allowed_delay)


NOTIFICATION_OUTAGES_SQL = """
WITH firsts AS (
    SELECT *, if(match_timestamp BETWEEN 1000000000000 AND 9999999999999, match_timestamp, NULL) * 1000 AS matched_us,
           epoch_us(received_at) - matched_us AS delay_us, received_at - to_microseconds(delay_us - 60000000) AS due_at
    FROM match_feed QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at, delivery_id) = 1
), overdue AS (
    SELECT *, count(*) FILTER (due_at > reached) OVER (ORDER BY due_at) AS outage
    FROM (SELECT *, max(received_at) OVER (ORDER BY due_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
          FROM firsts WHERE delay_us > 60000000)
), edges AS (
    SELECT *, sum(change) OVER (ORDER BY moment) AS backlog
    FROM (SELECT outage, delay_us, unnest([due_at, received_at]) AS moment, unnest([1, -1]) AS change,
                 unnest([user_a_id, user_b_id]) AS user_id FROM overdue)
)
SELECT min(moment) AS started_at, max(moment) AS ended_at, count(*) // 2 AS matches, count(DISTINCT user_id) AS users,
       max(backlog)::BIGINT AS peak_backlog, max(delay_us) // 1000 AS max_delay_ms
FROM edges GROUP BY outage
"""
