"""Swipe volume by day, week, region and subscription tier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requited.functions.times import (
    DAY,
    FIRST_PLAUSIBLE_MS,
    HOUR,
    MINUTE,
    to_micros,
    period_start,
    week_start,
)
from requited.operators.enrichment import SEGMENT, unambiguous_users

TRENDS_VIEW = "daily_swipe_trends"

CLOCK_AHEAD_TOLERANCE = 5 * MINUTE
LATE_AFTER_HOUR_END = 10 * MINUTE


def daily_trends(lake: DataFrame) -> DataFrame:
    """Count swipes and likes per UTC ingest day, region and tier.

    Undecodable rows count as swipes, and null keys form their own groups.
    """
    return lake.groupBy(
        period_start("ingest_time", DAY).alias("swipe_date"), *SEGMENT
    ).agg(
        F.count("*").alias("total_swipes"), F.count_if("is_like").alias("total_likes")
    )


def register_trends_view(lake: DataFrame) -> DataFrame:
    """Create or replace the session's SQL view ``daily_swipe_trends`` over ``lake``, and return that view."""
    daily_trends(lake).createOrReplaceTempView(TRENDS_VIEW)
    return lake.sparkSession.table(TRENDS_VIEW)


def weekly_rollup(lake: DataFrame) -> DataFrame:
    """Compute weekly totals at four grains, with distinct swipers and the week-over-week ratio.

    The lake is pre-aggregated by week and user before the grouping sets expand each row into four.
    """
    per_user = lake.groupBy(
        week_start("ingest_date").alias("week_start"), *SEGMENT, "user_id"
    ).agg(F.count("*").alias("swipes"), F.count_if("is_like").alias("likes"))
    # Must be listed in grouping_id order.
    grains = {
        "region_tier": SEGMENT,
        "region": ("region",),
        "tier": ("subscription_tier",),
        "all": (),
    }
    totals = per_user.groupingSets(
        [("week_start", *grain) for grain in grains.values()], "week_start", *SEGMENT
    ).agg(
        F.get(F.lit(list(grains)), F.grouping_id().cast("int")).alias("grain"),
        F.sum("swipes").alias("total_swipes"),
        F.sum("likes").alias("total_likes"),
        F.count_distinct("user_id").alias("swipers"),
    )
    prev_week_window = (
        Window.partitionBy("grain", *SEGMENT)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    growth = F.col("total_swipes") / F.max("total_swipes").over(prev_week_window)
    return totals.select(
        "grain",
        "week_start",
        *SEGMENT,
        "total_swipes",
        "total_likes",
        "swipers",
        growth.alias("growth")
    )


def like_flows(swipes: DataFrame, users: DataFrame) -> DataFrame:
    """Count swipes and likes by swiper segment and target segment."""
    segments = unambiguous_users(users)
    sums = (F.sum("swipes").alias("swipes"), F.sum("likes").alias("likes"))
    # Pre-aggregate to a few rows per target so popular targets do not skew the second join.
    per_target = (
        swipes.join(
            segments.toDF("user_id", "user_region", "user_tier"), "user_id", "left"
        )
        .groupBy("user_region", "user_tier", "target_id")
        .agg(F.count("*").alias("swipes"), F.count_if("is_like").alias("likes"))
    )
    return (
        per_target.join(
            segments.toDF("target_id", "target_region", "target_tier"),
            "target_id",
            "left",
        )
        .groupBy("user_region", "user_tier", "target_region", "target_tier")
        .agg(*sums)
        .withColumn("like_rate", F.col("likes") / F.col("swipes"))
    )


def _client_hour() -> Column:
    max_plausible_ms = (
        F.unix_millis("ingest_time") + to_micros(CLOCK_AHEAD_TOLERANCE) // 1000
    )
    is_plausible = F.col("event_timestamp").between(
        FIRST_PLAUSIBLE_MS, max_plausible_ms
    )
    return period_start(
        F.timestamp_millis(F.when(is_plausible, F.col("event_timestamp"))), HOUR
    )


def counts_by_client_hour(swipes: DataFrame) -> DataFrame:
    """Count swipes, likes and late arrivals per event-time hour. Implausible client timestamps get a null hour."""
    delay_us = F.unix_micros("ingest_time") - F.unix_micros("event_hour")
    return (
        swipes.withColumn("event_hour", _client_hour())
        .groupBy("event_hour")
        .agg(
            F.count("*").alias("swipes"),
            F.count_if("is_like").alias("likes"),
            F.count_if(delay_us >= to_micros(HOUR + LATE_AFTER_HOUR_END)).alias(
                "late_swipes"
            ),
        )
    )
