"""Exact and approximate analytics jobs for trends, traffic patterns and engagement."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from requited.functions.times import MINUTE
from requited.operators import engagement, sketches, traffic, trends
from requited.plans.sql_parts import UNAMBIGUOUS_USERS, fan_out_sql, daily_trends_sql
from requited.sources.inputs import read_input
from requited.sources.scratch import new_folder

_LIKES = "(SELECT * FROM swipe_lake WHERE is_like AND user_id <> target_id)"


def daily_swipe_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count swipes and likes by ingest date, region and tier, using the SQL view of the same name."""
    return trends.register_trends_view(read_input(spark, sf_dir, "swipe_lake"))


DAILY_SWIPE_TRENDS_SQL = daily_trends_sql("swipe_lake")


def weekly_trend_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate weekly trends with subtotals, distinct swiper counts and week-over-week growth."""
    return trends.weekly_rollup(read_input(spark, sf_dir, "swipe_lake"))


WEEKLY_TREND_ROLLUP_SQL = """
WITH weekly AS (
    SELECT ['region_tier', 'region', 'tier', 'all'][grouping(region, subscription_tier) + 1] AS grain, week_start,
           region, subscription_tier, count(*) AS total_swipes, count(*) FILTER (is_like) AS total_likes,
           count(DISTINCT user_id) AS swipers
    FROM (SELECT *, date_trunc('week', ingest_date)::DATE AS week_start FROM swipe_lake)
    GROUP BY week_start, CUBE (region, subscription_tier)
)
SELECT w.*, w.total_swipes / p.total_swipes AS growth
FROM weekly w LEFT JOIN weekly p
  ON p.grain = w.grain AND p.week_start = w.week_start - 7 AND p.region IS NOT DISTINCT FROM w.region
 AND p.subscription_tier IS NOT DISTINCT FROM w.subscription_tier
"""


def region_like_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate swipes, likes and like rate by the region and tier of both swiper and target."""
    return trends.like_flows(
        read_input(spark, sf_dir, "swipe_requests"),
        read_input(spark, sf_dir, "user_dim"),
    )


REGION_LIKE_FLOWS_SQL = f"""
WITH {UNAMBIGUOUS_USERS}
SELECT u.region AS user_region, u.subscription_tier AS user_tier, t.region AS target_region,
       t.subscription_tier AS target_tier, count(*) AS swipes, count(*) FILTER (is_like) AS likes,
       likes / swipes AS like_rate
FROM swipe_requests r LEFT JOIN users u ON u.user_id = r.user_id LEFT JOIN users t ON t.user_id = r.target_id
GROUP BY 1, 2, 3, 4
"""


def serial_swipers(
    spark: SparkSession, sf_dir: str, bucket: timedelta = MINUTE, min_targets: int = 5
) -> DataFrame:
    """Find users who like at least ``min_targets`` distinct targets in one time bucket (a minute by default).

    These bursts suggest that the user is swiping without viewing the profiles.
    """
    bursts = traffic.serial_swipers(
        read_input(spark, sf_dir, "swipe_lake"), bucket, min_targets
    )
    return bursts.withColumnRenamed("bucket_start", "minute_start")


SERIAL_SWIPERS_SQL = f"""
SELECT user_id, date_trunc('minute', ingest_time) AS minute_start, count(DISTINCT target_id) AS targets,
       count(*) AS likes
FROM {_LIKES} GROUP BY ALL HAVING targets >= 5
"""


def hot_targets(spark: SparkSession, sf_dir: str, min_fans: int = 10) -> DataFrame:
    """Rank targets liked by at least ``min_fans`` distinct users."""
    return traffic.hot_targets(read_input(spark, sf_dir, "swipe_lake"), min_fans)


HOT_TARGETS_SQL = f"""
SELECT target_id, count(DISTINCT user_id) AS fans, count(*) AS likes,
       row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, target_id) AS fan_rank
FROM {_LIKES} GROUP BY target_id HAVING fans >= 10
"""


def top_targets_by_region_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten targets by distinct fan count for each day and region."""
    return traffic.daily_leaderboards(read_input(spark, sf_dir, "swipe_lake"))


TOP_TARGETS_BY_REGION_DAY_SQL = f"""
SELECT ingest_date, region,
       (row_number() OVER (PARTITION BY ingest_date, region ORDER BY fans DESC, target_id))::INT AS fan_rank,
       target_id, fans
FROM (SELECT ingest_date, region, target_id, count(DISTINCT user_id) AS fans FROM {_LIKES} GROUP BY ALL)
QUALIFY fan_rank <= 10
"""


def like_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how concentrated each region's likes are among the targets its users swipe on.

    Reports the top 1%'s share of fans and the Gini coefficient.
    """
    return traffic.like_concentration(read_input(spark, sf_dir, "swipe_lake"))


LIKE_CONCENTRATION_SQL = """
SELECT region, n AS targets, count(*) FILTER (x = 0) AS unliked_targets, sum(x)::BIGINT AS fan_total,
       sum(x) FILTER (place <= (n + 99) // 100) / nullif(sum(x), 0) AS top_share,
       sum(x * (n + 1 - 2 * place)) / nullif(n * sum(x), 0) AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY x DESC) AS place,
             count(*) OVER (PARTITION BY region) AS n
      FROM (SELECT region, target_id, count(DISTINCT user_id) FILTER (is_like) AS x
            FROM swipe_lake WHERE user_id <> target_id GROUP BY ALL))
GROUP BY region, n
"""


def user_engagement_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each user's sent and received swipes, likes and matches."""
    swipes = read_input(spark, sf_dir, "swipe_lake")
    deliveries = read_input(spark, sf_dir, "match_feed")
    return engagement.engagement_summary(swipes, deliveries)


USER_ENGAGEMENT_SUMMARY_SQL = f"""
SELECT user_id, count(*) FILTER (role = 'sent') AS swipes_sent,
       count(*) FILTER (role = 'sent' AND is_like) AS likes_sent, count(*) FILTER (role = 'got') AS swipes_received,
       count(*) FILTER (role = 'got' AND is_like) AS likes_received, count(DISTINCT ingest_date) AS active_days,
       max(ingest_time) AS last_swipe_at, count(DISTINCT match_id) AS matches,
       count(DISTINCT nullif(partner_id, user_id)) AS partners
FROM (SELECT 'sent' AS role, user_id, is_like, ingest_date, ingest_time FROM swipe_lake
      UNION ALL BY NAME SELECT 'got' AS role, target_id AS user_id, is_like FROM swipe_lake
      UNION ALL BY NAME SELECT owner_id AS user_id, partner_id, match_id FROM {fan_out_sql("match_feed")})
WHERE user_id IS NOT NULL GROUP BY user_id
"""


def retention_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly cohort retention, split by whether the swiper matched in their first week.

    Shows how an early match correlates with retention.
    """
    swipes = read_input(spark, sf_dir, "swipe_lake")
    deliveries = read_input(spark, sf_dir, "match_feed")
    return engagement.retention_cohorts(swipes, deliveries)


RETENTION_COHORTS_SQL = f"""
WITH active AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', ingest_date)::DATE AS week
          FROM swipe_lake WHERE user_id IS NOT NULL)
), notified AS (
    SELECT DISTINCT owner_id, date_trunc('week', received_at)::DATE AS match_week FROM {fan_out_sql("match_feed")}
)
SELECT *,
       max(active_users) FILTER (weeks_since = 0) OVER (PARTITION BY cohort_week, matched_first_week) AS cohort_users,
       active_users / cohort_users AS retention
FROM (SELECT cohort_week, owner_id IS NOT NULL AS matched_first_week, ((week - cohort_week) // 7)::INT AS weeks_since,
             count(*) AS active_users
      FROM active LEFT JOIN notified ON owner_id = user_id AND match_week = cohort_week GROUP BY ALL)
"""


def active_users_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active swipers per region from persisted daily sketches."""
    active_users = sketches.ActiveUsers(spark, new_folder(spark, "active-users"))
    active_users.add(read_input(spark, sf_dir, "swipe_lake"))
    return active_users.estimates()


def fan_counts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct viewers and fans per target across the lake and new requests.

    Memory per target is bounded regardless of cardinality.
    """
    history, requests = (
        read_input(spark, sf_dir, table).select("user_id", "target_id", "is_like")
        for table in ("swipe_lake", "swipe_requests")
    )
    return sketches.audience_estimates(history.unionByName(requests))


def ingest_lag_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate swipe ingestion lag percentiles by day and region."""
    return sketches.ingest_lag_quantiles(read_input(spark, sf_dir, "swipe_lake"))
