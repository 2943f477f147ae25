"""Rate time series and dashboard metrics, computed from pre-aggregated per-second counts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.times import (
    DAY,
    SECOND,
    floor_div,
    timestamp_literal,
    period_index,
    period_start,
    format_time_of_day,
)
from requited.operators.ordering import with_preceding_aggregates

# Dashboard limits: rows in the recent matches list and seconds in the rate chart.
RECENT_MATCHES, CHART_POINTS = 50, 60


def _count_per_bucket(
    df: DataFrame, time: str, bucket: timedelta, count_col: str
) -> DataFrame:
    """Count rows per non-empty time bucket, keyed by the bucket's UTC start time."""
    return df.groupBy(period_start(time, bucket).alias("second_start")).agg(
        F.count("*").alias(count_col)
    )


def match_velocity(deliveries: DataFrame, bucket: timedelta = SECOND) -> DataFrame:
    """Count matches received per time bucket, including redeliveries. Supports batch and streaming input."""
    return _count_per_bucket(deliveries, "received_at", bucket, "matches")


def _with_preceding_seconds(series: DataFrame, **aggregates) -> DataFrame:
    return with_preceding_aggregates(
        series, ["second_start"], period_index("second_start", DAY), aggregates
    )


def _zero_if_null(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0))


def running_peak(velocity: DataFrame) -> DataFrame:
    """Return the running total and running peak rate for each second."""
    return _with_preceding_seconds(
        velocity, total=(F.sum, "matches"), peak=(F.max, "matches")
    ).select(
        "second_start",
        "matches",
        (_zero_if_null("total") + F.col("matches")).alias("total_matches"),
        F.greatest("peak", "matches").alias("peak_rate"),
        (F.col("matches") > _zero_if_null("peak")).alias("is_new_peak"),
    )


def match_stats(velocity: DataFrame) -> DataFrame:
    """Return one row with total matches, the latest second and its rate, and the peak rate and its first occurrence."""
    peak_order = F.struct(-F.col("matches"), "second_start")
    return velocity.agg(
        _zero_if_null(F.sum("matches")).alias("total_matches"),
        F.max("second_start").alias("current_second"),
        _zero_if_null(F.max_by("matches", F.struct("second_start", "matches"))).alias(
            "matches_per_second"
        ),
        _zero_if_null(F.max("matches")).alias("peak_rate"),
        F.min_by("second_start", peak_order).alias("peak_second"),
    )


def rate_chart(
    velocity: DataFrame, points: int = CHART_POINTS, as_of: datetime | None = None
) -> DataFrame:
    """Return zero-filled counts for the ``points`` seconds up to ``as_of`` (default: the last match), oldest first."""
    history = (
        velocity.filter(F.col("second_start") <= timestamp_literal(as_of))
        if as_of
        else velocity
    )
    latest = history.orderBy(F.desc("second_start")).limit(points)
    end = latest.agg(
        F.unix_seconds(
            timestamp_literal(as_of) if as_of else F.max("second_start")
        ).alias("end")
    ).dropna()
    numbered = end.select(
        "end", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point_no")
    )
    time_spine = numbered.withColumn(
        "second_start", F.timestamp_seconds(F.col("end") - points + F.col("point_no"))
    )
    chart = time_spine.join(latest, "second_start", "left")
    return chart.select(
        "point_no", "second_start", _zero_if_null("matches").alias("matches")
    )


def recent_deliveries(deliveries: DataFrame, limit: int = RECENT_MATCHES) -> DataFrame:
    """Return the most recent deliveries, newest first, labeled with the time of day the match was created."""
    newest_first = (F.desc("received_at"), F.desc("delivery_id"))
    return (
        deliveries.orderBy(*newest_first)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*newest_first)).alias("list_no"),
            *schemas.MATCH_DELIVERY.names,
            format_time_of_day(F.col("match_timestamp")).alias("time_label"),
        )
    )


def swipe_throughput(swipes: DataFrame, bucket: timedelta = SECOND) -> DataFrame:
    """Count swipes per bucket, with the running total and cumulative mean rate per second, including idle time."""
    series = _count_per_bucket(swipes, "ingest_time", bucket, "swipes")
    total = _zero_if_null("total") + F.col("swipes")
    elapsed = (
        F.unix_seconds("second_start")
        - F.unix_seconds(F.coalesce("start", "second_start"))
        + bucket // SECOND
    )
    return _with_preceding_seconds(
        series, total=(F.sum, "swipes"), start=(F.min, "second_start")
    ).select(
        "second_start",
        "swipes",
        total.alias("total_swipes"),
        elapsed.alias("elapsed_seconds"),
        (total / elapsed).alias("mean_rate"),
        floor_div(total, elapsed).alias("whole_rate"),
    )
