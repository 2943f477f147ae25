"""Churn prediction for swipers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.functions.times import DAY, floor_div, to_micros
from requited.models.classifier import fit_probability


def _churn_features_as_of(
    swipes: DataFrame, cutoff_us: int, horizon: timedelta
) -> DataFrame:
    """For users seen by the cutoff, build features from the previous ``horizon`` and ``churned`` from the next."""
    age_us = cutoff_us - F.unix_micros("ingest_time")
    daily_activity = (
        swipes.filter(F.col("user_id").isNotNull() & (age_us >= -to_micros(horizon)))
        .groupBy("user_id", floor_div(age_us, to_micros(DAY)).alias("days_ago"))
        .agg(F.count("*").alias("swipes"), F.max("ingest_time").alias("last_swipe_at"))
    )
    is_past = F.col("days_ago") >= 0
    is_recent = is_past & (F.col("days_ago") < horizon / DAY)
    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.max(F.when(is_past, F.col("last_swipe_at"))).alias("last_swipe_at"),
            F.bool_and(is_past).alias("churned"),
            F.count_if(is_recent).alias("active_days"),
            F.sum(F.when(is_recent, F.col("swipes")).otherwise(0)).alias("swipes"),
        )
        .filter(F.col("last_swipe_at").isNotNull())
        .withColumn(
            "days_away", (cutoff_us - F.unix_micros("last_swipe_at")) / to_micros(DAY)
        )
    )


def backtest_churn(swipes: DataFrame, horizon: timedelta = 14 * DAY) -> DataFrame:
    """Return each swiper's churn probability as of one ``horizon`` before the data ends, with the actual outcome.

    The model is trained on a snapshot one horizon earlier, so no data after the cutoff leaks into training.
    """
    cutoff_us = (
        swipes.agg(F.max(F.unix_micros("ingest_time"))).first()[0] or 0
    ) - to_micros(horizon)
    features = [
        F.log1p("days_away"),
        F.col("days_away"),
        F.log1p("active_days"),
        F.log1p("swipes"),
    ]
    probability = fit_probability(
        _churn_features_as_of(swipes, cutoff_us - to_micros(horizon), horizon),
        "churned",
        features,
    )
    test_df = _churn_features_as_of(swipes, cutoff_us, horizon)
    return test_df.select(
        "user_id", "last_swipe_at", "churned", probability.alias("churn_probability")
    )
