import random
from datetime import timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from requited.functions.times import DAY, HOUR
from requited.operators.daily_matching import DailyMatcher
from requited.operators.hot_pairs import summary_positions
from requited.operators.like_history import LikeHistory, request_likes
from requited.operators.matching import detect_matches, pending_likes, swipe_outcomes
from requited.operators.wait_rule import outcome_batches, wait_batches
from requited.schemas import SWIPE_REQUEST
from requited.session import temporary_settings
from tests import models
from tests.helpers import (
    START,
    assert_rows,
    to_multiset,
    make_df,
    get_query_plan,
    stopped_before_commit,
    swipes,
)

CASES = {
    "reciprocal": ("A>B B>A", ["AB"]),
    "first liker is user A": ("B>A A>B", ["BA"]),
    "like, then pass": ("A>B B!A", []),
    "a pass does not withdraw": ("A>B A!B B>A", ["AB"]),
    "duplicates do not queue": ("A>B A>B B>A B>A", ["AB"]),
    "a duplicate does not refresh": ("A>B A>B@10 B>A@16", []),
    "inside the lifetime": ("A>B B>A@14", ["AB"]),
    "at the deadline": ("A>B B>A@15", []),
    "a late reply starts a wait": ("A>B B>A@16 A>B@17", ["BA"]),
    "liking again after expiry": ("A>B A>B@16 B>A@20", ["AB"]),
    "a match uses up both likes": ("A>B B>A A>B", ["AB"]),
    "repeat match": ("A>B B>A A>B B>A", ["AB", "AB"]),
    "repeat match with roles swapped": ("A>B B>A B>A A>B", ["AB", "BA"]),
    "self-like": ("A>A A>A", []),
    "triangle": ("A>B B>C C>A", []),
    "a star answers one fan": ("A>Z B>Z C>Z Z>B", ["BZ"]),
    "separator inside ids": ("a:b>c b:c>a", []),
}


@pytest.mark.parametrize(("script", "expected"), CASES.values(), ids=CASES)
def test_matching_rule(spark, script, expected):
    matches = detect_matches(make_df(spark, SWIPE_REQUEST, swipes(script)))
    assert_rows(matches.select("user_a_id", "user_b_id"), map(tuple, expected))


def test_swipe_outcomes_reference_pending_like(spark):
    without_target = {
        "request_id": 9,
        "user_id": "A",
        "is_like": True,
        "ingest_time": START,
    }
    requests = [*swipes("A>B A>B A!B B>A B>A"), without_target]
    outcomes = swipe_outcomes(make_df(spark, SWIPE_REQUEST, requests)).drop(
        "user_id", "target_id"
    )
    like_outcomes = [
        (0, "stored", 0),
        (1, "duplicate", 0),
        (3, "matched", 0),
        (4, "stored", 4),
    ]
    assert_rows(outcomes, [*like_outcomes, (2, "pass", None), (9, "invalid", None)])


def test_pending_likes_as_of_earlier_time(spark):
    requests = make_df(spark, SWIPE_REQUEST, swipes("A>B C>D@1 C>D@2 D>C@15.5"))
    assert_rows(
        pending_likes(requests, as_of=START + 15 * DAY),
        [(1, "C", "D", START + DAY, START + 16 * DAY)],
    )


LIKE_SEQUENCE_STRATEGY = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 30), st.booleans()),
    min_size=1,
    max_size=40,
)


@given(LIKE_SEQUENCE_STRATEGY, st.integers(1, 7), st.sampled_from([None, 1, 5, 12]))
def test_matching_rule_is_independent_of_arrow_batch_size(likes, batch_size, lifetime):
    sorted_likes = sorted(likes, key=lambda like: like[:2])
    rows = [
        dict(zip(("pair", "liked_us", "from_lo"), like), like_id=like_id)
        for like_id, like in enumerate(sorted_likes)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(batch_size)
    expected = models.replay_likes(
        [(t, n, (p, lo), (p, not lo)) for n, (p, t, lo) in enumerate(sorted_likes)],
        lifetime,
    )

    outcomes = pa.Table.from_batches(outcome_batches(batches, ["pair"], lifetime))
    assert_rows(
        outcomes.select(["like_id", "outcome", "wait_id"]),
        [(like_id, *result) for like_id, result in expected.items()],
    )
    replies = {
        wait_id: like_id
        for like_id, (outcome, wait_id) in expected.items()
        if outcome == "matched"
    }
    waits = pa.Table.from_batches(wait_batches(batches, ["pair"], lifetime))
    assert_rows(
        waits.select(["like_id", "reply_id"]),
        {(wait_id, replies.get(wait_id)) for _, wait_id in expected.values()},
    )


def test_slice_summary_leaves_same_pending_like_as_full_slice():
    lifetime = 100

    def get_pending_like_id(likes):
        outcome, wait_id = models.replay_likes(likes, lifetime)[likes[-1][1]]
        return None if outcome == "matched" else wait_id

    for length in range(2, 11):
        for senders in product([True, False], repeat=length):
            if len(set(senders)) == 1:
                continue
            likes = [
                (lifetime + time, time, sender, not sender)
                for time, sender in enumerate(senders)
            ]
            summary = [
                likes[position] for position in summary_positions(np.array(senders))
            ]
            for pending_since, pending_sender in product(
                range(length + 1), [True, False]
            ):
                pending_like = (pending_since, -1, pending_sender, not pending_sender)
                assert get_pending_like_id(
                    [pending_like, *summary]
                ) == get_pending_like_id([pending_like, *likes])


def test_slice_summary_size_is_bounded():
    rng = np.random.default_rng(0)
    assert (
        max(
            len(summary_positions(rng.random(5000) < probability))
            for probability in np.linspace(0, 1, 50)
        )
        <= 18
    )
    assert len(summary_positions(np.arange(5000) % 2 == 0)) <= 18


def generate_skewed_pairs():
    """Generate likes for four hot pairs (alternating, one-sided for weeks, random, self-like) and low-volume pairs."""
    rng = random.Random(1)
    reply_predicates = {
        ("a", "b"): lambda index: index % 2,
        ("c", "d"): lambda index: index in (150, 151, 290),
        ("e", "f"): lambda index: rng.random() < 0.3,
        ("g", "g"): lambda index: 0,
    }
    likes = [
        (*(pair[::-1] if is_reply(index) else pair), START + hours * HOUR)
        for pair, is_reply in reply_predicates.items()
        for index, hours in enumerate(sorted(rng.choices(range(0, 1000, 3), k=300)))
    ]
    likes += [
        (*rng.sample("hijklmn", 2), START + rng.randrange(1000) * HOUR)
        for _ in range(100)
    ]
    return [
        (request_id, user, target, True, 0, time)
        for request_id, (user, target, time) in enumerate(likes)
    ]


@pytest.mark.parametrize("lifetime", [None, 15 * DAY, timedelta(hours=100)])
@pytest.mark.parametrize(("slice_likes", "lookahead"), [(17, 500), (17, 1), (120, 1)])
def test_sliced_hot_pairs_match_sequential_replay(
    spark, monkeypatch, lifetime, slice_likes, lookahead
):
    monkeypatch.setattr("requited.operators.hot_pairs.LOOKAHEAD_LIKES", lookahead)
    requests = generate_skewed_pairs()
    expected = models.replay_likes(
        [(time, like_id, user, target) for like_id, user, target, *_, time in requests],
        lifetime,
    )
    history = LikeHistory(
        request_likes(make_df(spark, SWIPE_REQUEST, requests)),
        hot_likes=50,
        slice_likes=slice_likes,
    )

    outcomes = history.outcomes(lifetime).select("like_id", "outcome", "wait_id")
    assert_rows(outcomes, [(like_id, *result) for like_id, result in expected.items()])
    replies = {
        wait_id: like_id
        for like_id, (outcome, wait_id) in expected.items()
        if outcome == "matched"
    }
    waits = history.waits(lifetime).select("like_id", "reply_id")
    assert_rows(
        waits, {(wait_id, replies.get(wait_id)) for _, wait_id in expected.values()}
    )


def test_daily_runs_are_restartable_and_idempotent(spark, tmp_path):
    requests = make_df(
        spark, SWIPE_REQUEST, swipes("A>B C>D E!F@1 B>A@3 A>B@3.5 D>C@20 C>D@20.5")
    )
    matcher = DailyMatcher(spark, str(tmp_path / "waits"))
    days = [(START + day_offset * DAY).date() for day_offset in (0, 1, 3, 20)]
    for day in days:
        with stopped_before_commit("waits"):
            matcher.run_day(day, requests)
        matcher.run_day(day, requests)
        matcher.run_day(day, requests)

    assert to_multiset(matcher.matches()) == to_multiset(detect_matches(requests))
    counts = [(2, 0, 0, 2), (0, 0, 0, 2), (1, 1, 0, 2), (1, 1, 2, 0)]
    assert_rows(matcher.summary(), [(day, *row) for day, row in zip(days, counts)])
    with pytest.raises(ValueError, match="in order"):
        matcher.run_day(days[1] + DAY, requests)


def test_daily_run_replays_pending_likes_only_for_pairs_with_new_likes(
    spark, tmp_path, monkeypatch
):
    requests = make_df(spark, SWIPE_REQUEST, swipes("A>B C>D E>F G>H B>A@1 C>D@1"))
    matcher = DailyMatcher(spark, str(tmp_path / "waits"))
    days = [(START + day_offset * DAY).date() for day_offset in (0, 1)]
    replayed_counts = []

    def count_likes(likes, *limits):
        replayed_counts.append(likes.count())
        return LikeHistory(likes, *limits)

    monkeypatch.setattr("requited.operators.daily_matching.LikeHistory", count_likes)
    matcher.catch_up(requests)
    assert replayed_counts == [4, 4]
    assert_rows(matcher.summary(), [(days[0], 4, 0, 0, 4), (days[1], 0, 1, 0, 3)])


def test_daily_run_scans_pending_state_once(spark, tmp_path, monkeypatch):
    requests = make_df(spark, SWIPE_REQUEST, swipes("A>B C>D B>A@1"))
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        DailyMatcher(spark, str(tmp_path / "waits")).catch_up(requests)
    assert "".join(plans).count("status=pending") == 1
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("waits/*/status=*")
    } == {"status=matched", "status=pending"}


def test_summary_of_edge_case_requests_reads_only_latest_state(spark, tmp_path):
    rows = 2 * swipes("A>B C>C >A E!F@1 B>A@2 G>H@2 H>G@2 A>B@2 C>C@16")
    rows += [
        {**rows[4], "request_id": 9 + index, column: None}
        for index, column in enumerate(("user_id", "target_id", "is_like"))
    ]
    matcher = DailyMatcher(spark, str(tmp_path / "waits"))
    matcher.catch_up(make_df(spark, SWIPE_REQUEST, []))
    assert_rows(matcher.summary(), [])

    matcher.catch_up(make_df(spark, SWIPE_REQUEST, rows))
    counts = {0: (3, 0, 0, 3), 1: (0, 0, 0, 3), 2: (4, 3, 0, 4), 16: (1, 0, 2, 3)}
    expected = [
        ((START + day_offset * DAY).date(), *row) for day_offset, row in counts.items()
    ]
    assert_rows(matcher.summary(), expected)
    # Deliberately corrupt an earlier state so that reading it would fail.
    for file in tmp_path.glob(
        f"waits/run_date={START.date()}/status=pending/*.parquet"
    ):
        file.write_bytes(b"damaged")
    assert_rows(matcher.summary(), expected)
