"""Per-user engagement metrics and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requited.functions.times import floor_div, utc_date, week_start
from requited.operators.timelines import fan_out


def engagement_summary(lake: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per user with counts of swipes and likes (sent and received) and matches.

    Each input is reduced to a few rows per user, then the results are unioned and aggregated to avoid outer joins.
    """
    sent_per_day = lake.groupBy("user_id", "ingest_date").agg(
        F.count("*").alias("swipes_sent"),
        F.count_if("is_like").alias("likes_sent"),
        F.max("ingest_time").alias("last_swipe_at"),
    )
    received = lake.groupBy(F.col("target_id").alias("user_id")).agg(
        F.count("*").alias("swipes_received"),
        F.count_if("is_like").alias("likes_received"),
    )
    user_deliveries = fan_out(deliveries).withColumnRenamed("owner_id", "user_id")
    matches = user_deliveries.select("user_id", "match_id").distinct()
    partners = (
        user_deliveries.filter(F.col("user_id") != F.col("partner_id"))
        .select("user_id", "partner_id")
        .distinct()
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return (
        sent_per_day.unionByName(received, allowMissingColumns=True)
        .unionByName(matches, allowMissingColumns=True)
        .unionByName(partners, allowMissingColumns=True)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *map(
                sum_or_zero,
                ("swipes_sent", "likes_sent", "swipes_received", "likes_received"),
            ),
            F.count("ingest_date").alias("active_days"),
            F.max("last_swipe_at").alias("last_swipe_at"),
            F.count("match_id").alias("matches"),
            F.count("partner_id").alias("partners"),
        )
    )


def retention_cohorts(lake: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute weekly retention by first active week, split by whether the user was notified of a match that week."""
    swipe_weeks = lake.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        week_start("ingest_date").alias("week"),
        F.lit(True).alias("is_swipe"),
    )
    notification_weeks = deliveries.select(
        F.explode(F.array("user_a_id", "user_b_id")).alias("user_id"),
        week_start(utc_date("received_at")).alias("week"),
        F.lit(False).alias("is_swipe"),
    )
    active_weeks = (
        swipe_weeks.unionByName(notification_weeks)
        .groupBy("user_id", "week")
        .agg(
            F.bool_or("is_swipe").alias("active"),
            F.bool_or(~F.col("is_swipe")).alias("matched"),
        )
        .filter("active")
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    cohort_keys = ("cohort_week", "matched_first_week")
    weeks_since = (
        floor_div(F.datediff("week", "cohort_week"), 7).cast("int").alias("weeks_since")
    )
    return (
        active_weeks.withColumn("cohort_week", F.first("week").over(user_window))
        .withColumn("matched_first_week", F.first("matched").over(user_window))
        .groupBy(*cohort_keys, weeks_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.first("active_users").over(
                Window.partitionBy(*cohort_keys).orderBy("weeks_since")
            ),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
