"""Traffic analysis: swipe bursts, popular targets and like concentration.

Distinct user counts group by both ids first, which spreads hot keys across tasks and avoids skew.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requited.functions.pairs import has_distinct_users, is_non_self_like
from requited.functions.times import MINUTE, floor_div, period_start
from requited.operators.ordering import top_per_group, with_row_number
from requited.sources.scratch import materialize


def serial_swipers(
    swipes: DataFrame, bucket: timedelta = MINUTE, min_targets: int = 5
) -> DataFrame:
    """Find users who like at least ``min_targets`` distinct targets within one time bucket."""
    return (
        swipes.filter(is_non_self_like())
        .groupBy("user_id", period_start("ingest_time", bucket).alias("bucket_start"))
        .agg(
            F.count_distinct("target_id").alias("targets"), F.count("*").alias("likes")
        )
        .filter(F.col("targets") >= min_targets)
    )


def hot_targets(swipes: DataFrame, min_fans: int = 10) -> DataFrame:
    """Find targets liked by at least ``min_fans`` distinct users, ranked by fan count and then by id."""
    fan_counts = (
        swipes.filter(is_non_self_like())
        .groupBy("target_id")
        .agg(F.count_distinct("user_id").alias("fans"), F.count("*").alias("likes"))
        .filter(F.col("fans") >= min_fans)
    )
    return with_row_number(
        materialize(fan_counts, "hot-targets"),
        [F.desc("fans"), "target_id"],
        "fan_rank",
    )


def daily_leaderboards(lake: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top targets by fan count for each day and swiper region."""
    keys = ["ingest_date", "region"]
    fans = (
        lake.filter(is_non_self_like())
        .groupBy(*keys, "target_id")
        .agg(F.count_distinct("user_id").alias("fans"))
    )
    top_targets = top_per_group(
        fans, keys, [F.desc("fans"), "target_id"], top_n, "fan_rank"
    )
    return top_targets.select(*keys, "fan_rank", "target_id", "fans")


def like_concentration(lake: DataFrame) -> DataFrame:
    """Compute the fan share of the top 1% of targets and the Gini coefficient of fan counts per region.

    Both are derived from a histogram of fan counts, which has at most about sqrt(2F) bins for F total fans.
    """
    pairs = (
        lake.filter(has_distinct_users())
        .groupBy("region", "target_id", "user_id")
        .agg(F.bool_or("is_like").alias("liked"))
    )
    per_target = pairs.groupBy("region", "target_id").agg(
        F.count_if("liked").alias("fans")
    )
    window = Window.partitionBy("region")
    fans, freq = F.col("fans"), F.col("count")
    histogram = per_target.groupBy("region", "fans").count()
    histogram = histogram.withColumns(
        {
            "above": F.sum(freq).over(window.orderBy(fans.desc())) - freq,
            "everyone": F.sum(freq).over(window),
        }
    )
    targets_above = F.col("above")
    total_targets = F.col("everyone")
    targets_below = total_targets - targets_above - freq
    targets_in_top = F.greatest(
        F.lit(0), F.least(freq, floor_div(total_targets + 99, 100) - targets_above)
    )
    fan_total = F.sum(fans * freq)
    gini_numerator = F.sum(
        (fans * freq).cast("double") * (targets_below - targets_above)
    )
    return histogram.groupBy("region").agg(
        F.sum(freq).alias("targets"),
        F.sum(F.when(fans == 0, freq).otherwise(0)).alias("unliked_targets"),
        fan_total.alias("fan_total"),
        F.try_divide(F.sum(fans * targets_in_top), fan_total).alias("top_share"),
        F.try_divide(gini_numerator, F.sum(freq).cast("double") * fan_total).alias(
            "gini"
        ),
    )
