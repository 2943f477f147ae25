"""Replay a table of likes through the matching rule, handling skewed pairs.

A regular pair needs one shuffle and one sort. A *hot* pair, which may account for a large share of the table, is
split into slices that are replayed in parallel.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.functions.pairs import PAIR_KEY_COLUMNS, has_both_ids, unordered_pair
from requited.operators.hot_pairs import (
    SLICE_KEY,
    find_hot_pairs,
    split_into_chunks,
    build_independent_slices,
)
from requited.operators.wait_rule import replay_outcomes, replay_waits
from requited.schemas import FLAG, LONG, TEXT, columns

# How long an unmatched like stays pending before it expires.
LIKE_LIFETIME = timedelta(days=15)

# ``from_lo`` is true if ``user_lo`` sent the like. Timestamps are epoch microseconds.
LIKE = columns(user_lo=TEXT, user_hi=TEXT, from_lo=FLAG, liked_us=LONG, like_id=LONG)

HOT_PAIR_LIKES = 100_000
SLICE_LIKES = 1_000_000


def pair_likes(swipes: DataFrame, time: str, *extra_columns: Column | str) -> DataFrame:
    """Extract likes from ``swipes``, keyed by pair. Passes and rows with missing IDs are dropped before any shuffle."""
    return swipes.filter(F.col("is_like") & has_both_ids()).select(
        *unordered_pair(),
        (F.col("user_id") <= F.col("target_id")).alias("from_lo"),
        F.unix_micros(time).alias("liked_us"),
        *extra_columns,
    )


def request_likes(requests: DataFrame) -> DataFrame:
    """Extract likes from swipe requests, using the ``LIKE`` schema."""
    return pair_likes(requests, "ingest_time", F.col("request_id").alias("like_id"))


class LikeHistory:
    """Likes with the ``LIKE`` schema that can be replayed with any lifetime (``None`` for no expiry).

    ``like_id`` breaks ties between a pair's likes with the same timestamp and must be unique among them. Pairs with
    roughly ``hot_likes`` or more likes are split into slices of at most ``slice_likes``. Pass ``hot_likes=None`` to
    skip hot pair detection.
    """

    def __init__(
        self,
        likes: DataFrame,
        hot_likes: int | None = HOT_PAIR_LIKES,
        slice_likes: int = SLICE_LIKES,
    ):
        self._ordinary = likes.select(*LIKE.names)
        self._hot = None
        hot_pairs = find_hot_pairs(self._ordinary, hot_likes) if hot_likes else None
        if hot_pairs is not None:
            self._hot = split_into_chunks(
                self._ordinary.join(hot_pairs, [*PAIR_KEY_COLUMNS], "semi"), slice_likes
            )
            self._ordinary = self._ordinary.join(hot_pairs, [*PAIR_KEY_COLUMNS], "anti")

    def outcomes(self, lifetime: timedelta | None = LIKE_LIFETIME) -> DataFrame:
        """Return each like with its ``outcome`` and the like that started its wait (``wait_us``, ``wait_id``)."""
        regular_outcomes = replay_outcomes(self._ordinary, PAIR_KEY_COLUMNS, lifetime)
        if self._hot is None:
            return regular_outcomes
        slice_outcomes = replay_outcomes(
            build_independent_slices(self._hot, lifetime), SLICE_KEY, lifetime
        )
        return regular_outcomes.unionByName(
            slice_outcomes.filter(~F.col("carried")).select(*regular_outcomes.columns)
        )

    def waits(self, lifetime: timedelta | None = LIKE_LIFETIME) -> DataFrame:
        """Return one row per wait, with the like that started it and, if matched, ``reply_us`` and ``reply_id``."""
        regular_waits = replay_waits(self._ordinary, PAIR_KEY_COLUMNS, lifetime)
        if self._hot is None:
            return regular_waits
        slice_waits = replay_waits(
            build_independent_slices(self._hot, lifetime), SLICE_KEY, lifetime
        )
        # Deduplicate waits that span several slices, since each slice emits its own row.
        reply_aggregates = [
            F.max(name).alias(name) for name in ("reply_us", "reply_id")
        ]
        return regular_waits.unionByName(
            slice_waits.groupBy(*LIKE.names).agg(*reply_aggregates)
        )
