"""Jobs that train models on lake data and evaluate them against later outcomes."""

from pyspark.sql import DataFrame, SparkSession

from requited.models import (
    automation,
    churn,
    desirability,
    forecast,
    likes,
    recommendations,
    segments,
)
from requited.sources.inputs import read_input


def desirability_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each user's appeal and selectivity, giving more weight to likes from selective swipers."""
    return desirability.rate_users(read_input(spark, sf_dir, "swipe_lake"))


def like_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted like probability and actual label for each new request."""
    scored = likes.predict_likes(
        read_input(spark, sf_dir, "swipe_lake"),
        read_input(spark, sf_dir, "swipe_requests"),
    )
    return scored.select("request_id", "is_like", "like_probability")


def like_back_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each initial like request is reciprocated in time, with the actual label."""
    return likes.predict_replies(
        read_input(spark, sf_dir, "swipe_lake"),
        read_input(spark, sf_dir, "swipe_requests"),
    )


def target_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten new targets per user and flag those the user later liked."""
    recommended = recommendations.recommend_targets(
        read_input(spark, sf_dir, "swipe_lake")
    )
    return recommendations.with_later_likes(
        recommended, read_input(spark, sf_dir, "swipe_requests")
    )


def churn_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each swiper's predicted churn probability and actual label for the last two weeks of lake data."""
    return churn.backtest_churn(read_input(spark, sf_dir, "swipe_lake"))


def swiper_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster swipers into five segments by volume, like rate and regularity."""
    return segments.swiper_segments(read_input(spark, sf_dir, "swipe_lake"))


def swipe_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual hourly swipe volume for the last week of lake data.

    Intended for capacity planning. The model is trained only on the preceding weeks.
    """
    return forecast.backtest_volume(read_input(spark, sf_dir, "swipe_lake"))


def automated_account_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score swipers for bot-like behavior based on swipe rate, like rate, time of day and target selection.

    Returns each swiper's four signals, the strongest signal, and a score from 0 to 1 used to rank accounts for
    review.
    """
    return automation.automation_scores(read_input(spark, sf_dir, "swipe_lake"))
