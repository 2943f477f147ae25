"""Test that the models have no target leakage and detect patterns injected into synthetic data."""

import random

import pytest
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.times import DAY, HOUR, MINUTE, SECOND
from requited.models.automation import automation_scores
from requited.models.churn import backtest_churn
from requited.models.forecast import backtest_volume
from requited.models.likes import predict_likes, predict_replies
from requited.models.segments import swiper_segments
from requited.sources.inputs import read_input
from tests.helpers import START, make_df


def make_swipe(user_id, target_id, is_like, time):
    return {
        "user_id": user_id,
        "target_id": target_id,
        "is_like": is_like,
        "ingest_time": time,
        "ingest_date": time.date(),
    }


def collect_scores(df, *columns):
    return {tuple(row[:-1]): row[-1] for row in df.select(*columns).collect()}


def test_like_probabilities_have_no_target_leakage(spark, awkward_dir):
    lake, requests = (
        read_input(spark, awkward_dir, table)
        for table in ("swipe_lake", "swipe_requests")
    )
    baseline_scores, flipped_scores = (
        collect_scores(predict_likes(lake, swipes), "request_id", "like_probability")
        for swipes in (requests, requests.withColumn("is_like", ~F.col("is_like")))
    )
    assert baseline_scores == pytest.approx(flipped_scores, abs=1e-6)


def test_reply_probabilities_ignore_other_requests(spark, awkward_dir):
    lake, requests = (
        read_input(spark, awkward_dir, table)
        for table in ("swipe_lake", "swipe_requests")
    )
    baseline_scores, no_reply_scores = (
        collect_scores(
            predict_replies(lake, swipes).filter("user_id < target_id"),
            "user_id",
            "target_id",
            "probability",
        )
        for swipes in (
            requests,
            requests.withColumn("is_like", F.expr("is_like AND user_id < target_id")),
        )
    )
    assert baseline_scores and baseline_scores == pytest.approx(
        {pair: no_reply_scores[pair] for pair in baseline_scores}, abs=1e-6
    )


def test_churn_scores_ignore_activity_after_cutoff(spark):
    rng = random.Random(5)
    churn_days = {f"user {index}": rng.randrange(1, 80) for index in range(300)}
    visits = [
        (user, day)
        for user, churn_day in churn_days.items()
        for day in range(min(churn_day, 42))
        if rng.random() < 0.5
    ]
    final_visit = ("last", 42)
    full_backtest, truncated_backtest = (
        backtest_churn(
            make_df(
                spark,
                schemas.LAKE,
                [
                    make_swipe(user, "x", True, START + day * DAY)
                    for user, day in history
                ],
            )
        )
        for history in (
            [*visits, final_visit],
            [*[visit for visit in visits if visit[1] <= 28], final_visit],
        )
    )
    churn_scores = collect_scores(full_backtest, "user_id", "churn_probability")
    assert churn_scores == pytest.approx(
        collect_scores(truncated_backtest, "user_id", "churn_probability"), abs=1e-6
    )
    assert (
        min(score for (user,), score in churn_scores.items() if churn_days[user] < 14)
        > 0.8
    )


def test_forecast_reproduces_weekly_seasonality_regardless_of_holdout_data(spark):
    def get_hourly_volume(hour):
        return (1 + hour // 24 % 7) * (hour % 24 // 8)

    counts = {
        hour: get_hourly_volume(hour) if hour < 4 * 168 else 1
        for hour in range(5 * 168)
    }
    rows = [
        make_swipe(None, None, None, START + hour * HOUR)
        for hour, count in counts.items()
        for _ in range(count)
    ]
    forecast = (
        backtest_volume(make_df(spark, schemas.LAKE, rows))
        .orderBy("hour_start")
        .collect()
    )
    assert [row.forecast_swipes for row in forecast] == pytest.approx(
        [get_hourly_volume(hour) for hour in range(168)]
    )


def test_forecast_beats_seasonal_naive_baseline_with_trend_and_weekly_peak(spark):
    def get_hourly_volume(hour):
        return (10 + hour // 168) * (5 if hour % 168 > 162 else 1)

    rows = [
        make_swipe(None, None, None, START + hour * HOUR)
        for hour in range(5 * 168)
        for _ in range(get_hourly_volume(hour))
    ]
    for row in backtest_volume(make_df(spark, schemas.LAKE, rows)).collect():
        assert abs(row.forecast_swipes - row.actual_swipes) < abs(
            row.previous_week_swipes - row.actual_swipes
        )


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_all_segments_are_used_given_enough_distinct_swipers(spark, kinds):
    volumes = [1] * 200 + list(range(1, kinds + 1))
    rows = [
        make_swipe(str(user), "x", True, START)
        for user, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    segments = (
        swiper_segments(make_df(spark, schemas.LAKE, rows))
        .select("swipes", "segment")
        .distinct()
        .collect()
    )
    assert len(segments) == kinds and {row.segment for row in segments} == set(
        range(min(kinds, 5))
    )


def test_automation_scores_flag_only_scripted_account(spark):
    rng = random.Random(6)
    human_users = [f"person {index}" for index in range(100)]
    rows = [
        make_swipe(
            user,
            rng.choice(human_users),
            rng.random() < 0.5,
            START + day * DAY + rng.randrange(1080, 1320) * MINUTE,
        )
        for user in human_users
        for day in range(40)
    ]
    rows += [
        make_swipe(
            "script", f"stranger {index}", True, START + 3 * HOUR + index * SECOND
        )
        for index in range(300)
    ]
    rows += [make_swipe("newcomer", "stranger 1", True, START + 3 * HOUR)]
    flagged = automation_scores(make_df(spark, schemas.LAKE, rows)).filter(
        "automation_score > 0.5"
    )
    assert [row.user_id for row in flagged.collect()] == ["script"]
