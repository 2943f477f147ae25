"""Test that both recommendation code paths are exact and only high-volume swipers use the row-per-rank path."""

import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from requited import schemas
from requited.graph.edges import SwipeGraph
from requited.models import recommendations
from tests.helpers import assert_rows, make_df


def test_top_k_is_exact_and_only_high_volume_swipers_use_per_row_ranking(
    spark, monkeypatch
):
    rng = random.Random(8)
    users = [f"{index % 3} {index}" for index in range(40)]
    swiped_targets = {
        user: set(rng.sample(users, rng.choice([3, 9, 38]))) - {user} for user in users
    }
    rows = [
        (user, target, rng.random() < 0.5, 0)
        for user in users
        for target in sorted(swiped_targets[user])
    ]
    monkeypatch.setattr(recommendations, "_PROLIFIC_SWIPES", 9)
    monkeypatch.setattr(
        recommendations,
        "find_pools",
        lambda graph: graph.users.selectExpr("node", "ascii(user_id)"),
    )
    with patch.object(
        recommendations, "_first_open_places", wraps=recommendations._first_open_places
    ) as per_row_spy:
        actual = recommendations.recommend_targets(
            make_df(spark, schemas.SWIPE, rows), size=4
        ).collect()

    likes = [(user, target) for user, target, is_like, _ in rows if is_like]
    likers = {user for user, _ in likes}
    like_counts = Counter(target for _, target in likes)
    community_likes = Counter((user[0], target) for user, target in likes)
    community_sizes = Counter(user[0] for user in likers)
    assert per_row_spy.call_args.args[1].select("src").distinct().count() == sum(
        len(swiped_targets[user]) > 9 for user in likers
    )
    for user in likers:
        scores = {
            target: (
                5 * like_counts[target] / len(likers) + community_likes[user[0], target]
            )
            / (community_sizes[user[0]] + 5)
            for target in like_counts.keys() - swiped_targets[user] - {user}
        }
        ranked = sorted(
            (row.rec_rank, row.target_id, row.score)
            for row in actual
            if row.user_id == user
        )
        assert [score for _, _, score in ranked] == pytest.approx(
            sorted(scores.values(), reverse=True)[:4]
        )
        assert all(
            scores.pop(target) == pytest.approx(score) for _, target, score in ranked
        )


def test_graph_keeps_users_distinct_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    rows = [
        ("a", "b", True, 0),
        ("a", "b", False, 0),
        ("a", "c", None, 0),
        ("c", "c", True, 0),
        (None, "a", True, 0),
    ]
    graph = SwipeGraph(make_df(spark, schemas.SWIPE, rows))
    edges_with_ids = graph.with_ids(graph.edges, "src", "dst").select(
        "src", "dst", "liked"
    )
    assert_rows(edges_with_ids, [("a", "b", True), ("a", "c", False)])
