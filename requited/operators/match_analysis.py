"""Analyze the matcher by replaying swipes: what-if scenarios, match delays, funnels and reconciliation."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requited.functions.pairs import (
    PAIR_KEY_COLUMNS,
    has_both_ids,
    sender,
    unordered_pair,
)
from requited.functions.times import floor_div, timestamp_literal, utc_date
from requited.operators.enrichment import SEGMENT, unambiguous_users
from requited.operators.like_history import (
    LIKE_LIFETIME,
    LikeHistory,
    pair_likes,
    request_likes,
)
from requited.operators.matching import (
    detect_matches,
    is_matched,
    is_pending,
    latest_ingest_time,
)
from requited.sources.scratch import materialize


def compare_lifetimes(
    requests: DataFrame, lifetimes: Mapping[str, timedelta | None]
) -> DataFrame:
    """Return one row of totals per named lifetime. All replays reuse the same shuffle of the likes."""
    history = LikeHistory(request_likes(requests))
    as_of = latest_ingest_time(requests)

    def compute_totals(name: str) -> DataFrame:
        waits = history.waits(lifetimes[name]).select(
            *[F.when(is_matched(), F.col(key)).alias(key) for key in PAIR_KEY_COLUMNS],
            is_pending(lifetimes[name], as_of).alias("is_pending"),
        )
        # Unmatched waits now have null IDs, so partial aggregation reduces them to two rows before the shuffle.
        wait_counts = waits.groupBy(*PAIR_KEY_COLUMNS, "is_pending").count()
        has_match = F.col("user_lo").isNotNull()

        def count_waits_where(condition):
            return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

        return wait_counts.agg(
            F.lit(name).alias("lifetime"),
            count_waits_where(F.lit(True)).alias("stored"),
            count_waits_where(has_match).alias("matches"),
            F.count_if(has_match).alias("matched_pairs"),
            count_waits_where(F.col("is_pending")).alias("pending"),
            count_waits_where(~has_match & ~F.col("is_pending")).alias("expired"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, lifetimes))


def cold_start_difference(
    requests: DataFrame, restart_time: datetime, lifetime: timedelta = LIKE_LIFETIME
) -> DataFrame:
    """Return the ``lost`` and ``extra`` matches caused by restarting the matcher without its state."""
    baseline_matches = detect_matches(requests, lifetime).filter(
        F.col("matched_at") >= timestamp_literal(restart_time)
    )
    cold_start_matches = detect_matches(
        requests.filter(F.col("ingest_time") >= timestamp_literal(restart_time)),
        lifetime,
    )
    match_keys = ("request_id", "user_a_id", "user_b_id", "matched_at")
    signed_matches = baseline_matches.select(
        *match_keys, F.lit(1).alias("vote")
    ).unionByName(cold_start_matches.select(*match_keys, F.lit(-1).alias("vote")))
    differences = (
        signed_matches.groupBy(*match_keys)
        .agg(F.sum("vote").alias("vote"))
        .filter(F.col("vote") != 0)
    )
    return differences.select(
        *match_keys,
        F.when(F.col("vote") > 0, "lost").otherwise("extra").alias("effect"),
    )


def funnel_by_segment(
    requests: DataFrame, users: DataFrame, lifetime: timedelta = LIKE_LIFETIME
) -> DataFrame:
    """Count swipes, likes, waits and matches by the swiper's region and tier, aggregating per user before the join."""
    count_columns = ("swipes", "likes", "waits_started", "waits_matched")
    user_swipes = requests.filter(has_both_ids()).select(
        "user_id", F.lit(True).alias("is_swipe"), "is_like"
    )
    waits = LikeHistory(request_likes(requests)).waits(lifetime)
    user_waits = waits.select(
        sender().alias("user_id"), is_matched().alias("was_matched")
    )
    user_counts = (
        user_swipes.unionByName(user_waits, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.count("is_swipe"),
            F.count_if("is_like"),
            F.count("was_matched"),
            F.count_if("was_matched"),
        )
        .toDF("user_id", *count_columns)
    )
    return (
        user_counts.join(unambiguous_users(users), "user_id", "left")
        .groupBy(*SEGMENT)
        .agg(
            F.count("*").alias("swipers"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .withColumn("match_rate", F.try_divide("waits_matched", "waits_started"))
    )


def match_delay_percentiles(
    requests: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    lifetime: timedelta = LIKE_LIFETIME,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the delay from like to match, per day.

    A histogram of one-minute buckets locates each target rank, so only those buckets need to be sorted.
    """
    matches = LikeHistory(request_likes(requests)).waits(lifetime).filter(is_matched())
    match_date = utc_date(F.timestamp_micros("reply_us")).alias("match_date")
    delay_ms = floor_div(F.col("reply_us") - F.col("liked_us"), 1000).alias("delay_ms")
    delay_counts = materialize(matches.groupBy(match_date, delay_ms).count(), "delays")
    delay_counts = delay_counts.withColumn(
        "minute", floor_div(F.col("delay_ms"), 60_000)
    )

    percentile_by_column = {f"p{percent}_ms": percent for percent in percentiles} | {
        "max_ms": 100
    }
    ranks = {
        name: floor_div(F.col("matches") * percent + 99, 100)
        for name, percent in percentile_by_column.items()
    }
    day_window = Window.partitionBy("match_date")
    target_buckets = (
        delay_counts.groupBy("match_date", "minute")
        .agg(F.sum("count").alias("size"))
        .withColumn("matches", F.sum("size").over(day_window))
        .withColumn(
            "shorter", F.sum("size").over(day_window.orderBy("minute")) - F.col("size")
        )
        .filter(
            reduce(
                or_,
                [
                    (rank - F.col("shorter")).between(1, F.col("size"))
                    for rank in ranks.values()
                ],
            )
        )
    )
    cumulative_count = F.col("shorter") + F.sum("count").over(
        Window.partitionBy("match_date", "minute").orderBy("delay_ms")
    )
    return (
        delay_counts.join(target_buckets, ["match_date", "minute"])
        .withColumn("at_most", cumulative_count)
        .groupBy("match_date", "matches")
        .agg(
            *[
                F.min(F.when(F.col("at_most") >= rank, F.col("delay_ms"))).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )


def reconcile_matches(
    lake: DataFrame, deliveries: DataFrame, lifetime: timedelta = LIKE_LIFETIME
) -> DataFrame:
    """Return pairs with fewer (``missed``) or more (``unsupported``) delivered matches than expected from the lake."""
    # Lake rows have no unique key. Break timestamp ties by sender (lower ID first), then by row position for duplicates.
    sender_rank = F.when(F.col("user_id") <= F.col("target_id"), 0).otherwise(2**62)
    likes = pair_likes(
        lake,
        "ingest_time",
        (sender_rank + F.monotonically_increasing_id()).alias("like_id"),
    )
    expected_matches = (
        LikeHistory(likes)
        .waits(lifetime)
        .filter(is_matched())
        .select(*PAIR_KEY_COLUMNS, F.lit(True).alias("expected"))
    )
    delivered_matches = deliveries.select(
        *unordered_pair("user_a_id", "user_b_id"), "match_id"
    ).distinct()
    pair_counts = (
        expected_matches.unionByName(delivered_matches, allowMissingColumns=True)
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(
            F.count("expected").alias("expected_matches"),
            F.count("match_id").alias("announced_matches"),
        )
    )
    count_diff = F.col("expected_matches") - F.col("announced_matches")
    return pair_counts.filter(count_diff != 0).withColumn(
        "finding", F.when(count_diff > 0, "missed").otherwise("unsupported")
    )
