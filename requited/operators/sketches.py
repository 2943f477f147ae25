"""Approximate aggregates using bounded-size sketches that are merged map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requited.functions.pairs import has_distinct_users
from requited.functions.times import is_plausible_ms
from requited.schemas import BYTES, DATE, TEXT, columns
from requited.sources.lake import PARTITION
from requited.sources.tables import UpsertTable

_DAILY_SKETCH = columns(ingest_date=DATE, region=TEXT, users=BYTES)

# HyperLogLog with 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.1%.
_REGISTER_BITS = 13
# Maximum quantile rank error, as a fraction of the group's row count.
_RANK_ERROR = 0.0005


def _user_sketch(condition: Column | bool = True) -> Column:
    # Hash the ids first because the sketch ignores the empty string, which is a valid id.
    return F.hll_sketch_agg(
        F.when(F.lit(condition), F.xxhash64("user_id")), _REGISTER_BITS
    )


class ActiveUsers:
    """Persisted HyperLogLog sketches of active swipers per day and region. Adding swipes is idempotent."""

    def __init__(self, spark: SparkSession, location: str):
        self.sketches = UpsertTable(
            spark,
            location,
            _DAILY_SKETCH,
            PARTITION,
            lambda: [F.hll_union_agg("users").alias("users")],
        )

    def add(self, lake: DataFrame) -> None:
        swipes = lake.filter(F.col("user_id").isNotNull())
        self.sketches.upsert(
            swipes.groupBy(*PARTITION).agg(_user_sketch().alias("users"))
        )

    def estimates(self, window_days: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Estimate distinct swipers over trailing windows ending on each stored day, using only the sketches."""
        exploded = self.sketches.read().withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )

        def estimate_users(days: int) -> Column:
            merged = F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
            return F.hll_sketch_estimate(merged).alias(f"users_{days}d")

        return (
            exploded.groupBy(
                F.date_add("ingest_date", "age").alias("ingest_date"), "region"
            )
            .agg(*map(estimate_users, window_days), F.min("age").alias("youngest"))
            .filter(F.col("youngest") == 0)
            .drop("youngest")
        )


def audience_estimates(swipes: DataFrame) -> DataFrame:
    """Return the exact swipe count and approximate distinct viewer and fan counts per target."""
    return (
        swipes.filter(has_distinct_users())
        .groupBy("target_id")
        .agg(
            F.count("*").alias("swipes"),
            F.hll_sketch_estimate(_user_sketch()).alias("viewers"),
            F.hll_sketch_estimate(_user_sketch(F.col("is_like"))).alias("fans"),
        )
    )


def ingest_lag_quantiles(
    lake: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate event-to-ingest lag percentiles per day and region, excluding implausible client timestamps."""
    lag_ms = F.unix_millis("ingest_time") - F.col("event_timestamp")
    quantiles = F.percentile_approx(
        lag_ms, [percentile / 100 for percentile in percentiles], int(1 / _RANK_ERROR)
    )
    return (
        lake.filter(is_plausible_ms(F.col("event_timestamp")))
        .groupBy(*PARTITION)
        .agg(
            F.count("*").alias("swipes"),
            *[
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ],
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )
