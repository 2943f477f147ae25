"""Compute matches, outcomes and pending likes from a table of swipe requests, using the live matcher's rules."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.functions.pairs import (
    PAIR_KEY_COLUMNS,
    has_both_ids,
    match_id,
    pair_label,
    recipient,
    sender,
    unordered_pair,
)
from requited.functions.times import timestamp_literal, to_micros
from requited.operators.like_history import LIKE_LIFETIME, LikeHistory, request_likes


def is_matched() -> Column:
    """Return whether a wait ended in a match."""
    return F.col("reply_us").isNotNull()


def is_pending(lifetime: timedelta | None, as_of: Column) -> Column:
    """Return whether a wait is unmatched and expires strictly after ``as_of``."""
    if lifetime is None:
        return ~is_matched()
    return ~is_matched() & (
        F.col("liked_us") + to_micros(lifetime) > F.unix_micros(as_of)
    )


def latest_ingest_time(swipes: DataFrame) -> Column:
    """Return the maximum ``ingest_time`` as a scalar subquery."""
    return swipes.agg(F.max("ingest_time")).scalar()


def match_columns() -> tuple[Column, ...]:
    """Map a wait to match columns: user A liked first, user B replied. Reply-derived columns are null if unmatched."""
    return (
        F.col("reply_id").alias("request_id"),
        F.col("like_id").alias("first_request_id"),
        sender().alias("user_a_id"),
        recipient().alias("user_b_id"),
        F.timestamp_micros("reply_us").alias("matched_at"),
        F.when(is_matched(), match_id("reply_id")).alias("match_id"),
    )


def detect_matches(
    requests: DataFrame, lifetime: timedelta | None = LIKE_LIFETIME
) -> DataFrame:
    """One row per match. A match uses up both likes, so a pair needs two fresh ones to match again."""
    return (
        LikeHistory(request_likes(requests))
        .waits(lifetime)
        .filter(is_matched())
        .select(*match_columns())
    )


def swipe_outcomes(
    requests: DataFrame, lifetime: timedelta | None = LIKE_LIFETIME
) -> DataFrame:
    """Classify each request as ``invalid``, ``pass``, ``stored``, ``duplicate`` or ``matched``."""
    outcomes = LikeHistory(request_likes(requests)).outcomes(lifetime)
    likes = outcomes.select(
        F.col("like_id").alias("request_id"),
        sender().alias("user_id"),
        recipient().alias("target_id"),
        "outcome",
        F.col("wait_id").alias("wait_request_id"),
    )
    other_requests = requests.filter(
        ~(F.col("is_like").eqNullSafe(True) & has_both_ids())
    ).select(
        "request_id",
        "user_id",
        "target_id",
        F.when(has_both_ids(), "pass").otherwise("invalid").alias("outcome"),
    )
    return likes.unionByName(other_requests, allowMissingColumns=True)


def pending_likes(
    requests: DataFrame,
    lifetime: timedelta = LIKE_LIFETIME,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the likes still pending at ``as_of``, which defaults to the latest request's ingest time."""
    if as_of is None:
        cutoff = latest_ingest_time(requests)
    else:
        cutoff = timestamp_literal(as_of)
        requests = requests.filter(F.col("ingest_time") <= cutoff)
    waits = LikeHistory(request_likes(requests)).waits(lifetime)
    return waits.filter(is_pending(lifetime, cutoff)).select(
        F.col("like_id").alias("request_id"),
        sender().alias("waiting_user_id"),
        recipient().alias("awaited_user_id"),
        F.timestamp_micros("liked_us").alias("waiting_since"),
        F.timestamp_micros(F.col("liked_us") + to_micros(lifetime)).alias("expires_at"),
    )


def pair_activity(swipes: DataFrame) -> DataFrame:
    """Aggregate swipes per unordered pair: likes in each direction, passes, and first and last swipe times."""
    is_like = F.col("is_like").eqNullSafe(True)
    from_lo = F.col("user_id") <= F.col("target_id")
    pairs = (
        swipes.filter(has_both_ids())
        .groupBy(*unordered_pair())
        .agg(
            F.count_if(is_like & from_lo).alias("lo_likes"),
            F.count_if(is_like & ~from_lo).alias("hi_likes"),
            F.count_if(~is_like).alias("passes"),
            F.min("ingest_time").alias("first_swipe_at"),
            F.max("ingest_time").alias("last_swipe_at"),
        )
    )
    is_mutual = (F.col("lo_likes") > 0) & (F.col("hi_likes") > 0)
    return pairs.select(
        *PAIR_KEY_COLUMNS,
        pair_label().alias("pair_key"),
        *pairs.columns[len(PAIR_KEY_COLUMNS) :],
        is_mutual.alias("mutual")
    )
