"""Enrich swipes with subscription tier and region from the user dimension.

The joins use no broadcast hint because the dimension grows with the user base. Spark broadcasts it while its
runtime size allows, and otherwise shuffles both sides and splits partitions skewed by very active users.
"""

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited import schemas
from requited.operators.joins import prefilter_by_batch_keys
from requited.sources.scratch import materialize

SEGMENT = ("region", "subscription_tier")


def blank_region_as_null(df: DataFrame) -> DataFrame:
    """Convert empty regions to null, since partition paths cannot distinguish the two."""
    return df.withColumn("region", F.nullif("region", F.lit("")))


def enrich_swipes(swipes: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join swipes to users: one lake row per matching dimension row, or null tier and region if none match."""
    return swipes.join(blank_region_as_null(users), "user_id", "left").select(
        *schemas.LAKE.names
    )


class UserDimension:
    """User dimension for micro-batches. Caches the result of ``load`` and reloads it after ``max_age``.

    Catch-up streams omit ``max_age`` and read the dimension without caching.
    """

    def __init__(self, load: Callable[[], DataFrame], max_age: timedelta | None = None):
        self._load, self._max_age = load, max_age
        self._cached: DataFrame | None = None
        self._loaded_at = 0.0

    def current(self) -> DataFrame:
        if self._max_age is None:
            return self._load()
        if (
            self._cached is None
            or time.monotonic() - self._loaded_at >= self._max_age.total_seconds()
        ):
            if self._cached is not None:
                self._cached.unpersist()
            self._cached, self._loaded_at = self._load().persist(), time.monotonic()
        return self._cached

    def enrich(self, swipes: DataFrame) -> DataFrame:
        """Apply :func:`enrich_swipes` to a micro-batch, prefiltering the dimension to the batch's user IDs."""
        batch = materialize(
            swipes.select(*schemas.SWIPE.names, "ingest_time", "ingest_date"), "swipes"
        )
        return enrich_swipes(
            batch, prefilter_by_batch_keys(self.current(), batch, ["user_id"])
        )


def unambiguous_users(users: DataFrame) -> DataFrame:
    """Deduplicate users, dropping those with conflicting dimension rows. The source enforces no primary key."""
    segments = users.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.struct(*SEGMENT).alias("segment")
    )
    bounds = segments.groupBy("user_id").agg(
        F.min("segment").alias("least"), F.max("segment").alias("greatest")
    )
    return materialize(
        bounds.filter(F.col("least") == F.col("greatest")).select("user_id", "least.*"),
        "users",
    )
