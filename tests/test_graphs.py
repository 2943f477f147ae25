"""Test graph algorithms on topologies absent from typical data: long chains, linked cycles and multiple hubs."""

import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path
from unittest.mock import patch

import pytest

from requited import schemas
from requited.functions.times import EPOCH, SECOND
from requited.graph import centrality, components, overlaps, similarity, triangles
from requited.graph.communities import detect_like_communities
from requited.graph.pairing import exclusive_pairs
from requited.graph.sets import count_shared
from requited.sources.scratch import WorkingTable
from tests import models
from tests.helpers import assert_rows, make_df

EDGE_SCHEMA = schemas.columns(src=schemas.TEXT, dst=schemas.TEXT)


def names(prefix, count):
    return [f"{prefix}{i:04}" for i in range(count)]


def make_cycle_edges(nodes):
    return list(pairwise([*nodes, nodes[0]]))


def flatten_results(results):
    return [(node, *values) for node, values in results.items()]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def steps():
    with patch.object(
        WorkingTable, "update", autospec=True, side_effect=WorkingTable.update
    ) as update_spy:
        yield update_spy


@pytest.fixture(scope="module")
def crowd():
    """Return random like edges among 80 users, six with high out-degree and two with high in-degree."""
    rng = random.Random(2)
    users = ["", "🌿", *names("u", 78)]
    edges = {
        (user, target)
        for user in users
        for target in rng.sample(users[:30], rng.randrange(1, 12))
    }
    edges |= {
        (fan, target) for fan in users[-6:] for target in users if rng.random() < 0.75
    }
    edges |= {(user, hub) for hub in users[:2] for user in users if rng.random() < 0.9}
    return sorted((user, target) for user, target in edges if user != target)


def test_connected_components_converges_quickly_on_long_chain(spark, steps):
    edges = [*pairwise(names("a", 1500)), ("", "z")]
    assert_rows(
        components.connected_components(make_df(spark, EDGE_SCHEMA, edges)),
        flatten_results(models.connected_components(edges)),
    )
    assert steps.call_count < 60


def test_strongly_connected_components_on_cycles_linked_by_paths(spark, steps):
    small_cycles = [names(f"r{i}-", 3) for i in range(8)]
    edges = make_cycle_edges(names("a", 400)) + [
        edge for nodes in small_cycles for edge in make_cycle_edges(nodes)
    ]
    edges += pairwise(
        ["a0000", *names("p", 30), *[nodes[0] for nodes in small_cycles], ""]
    )
    assert_rows(
        components.strongly_connected_components(make_df(spark, EDGE_SCHEMA, edges)),
        flatten_results(models.strong_components(edges)),
    )
    assert steps.call_count < 100


def test_core_numbers_and_hop_counts_on_clique_with_attached_path(spark):
    edges = [
        *combinations(names("c", 5), 2),
        *pairwise(["c0004", *names("t", 8)]),
        *make_cycle_edges(names("r", 30)),
    ]
    assert_rows(
        centrality.core_numbers(make_df(spark, EDGE_SCHEMA, edges)),
        flatten_results(models.core_numbers(edges)),
    )
    assert_rows(
        centrality.hops_from_hub(make_df(spark, EDGE_SCHEMA, edges)),
        flatten_results(models.hops_from_hub(edges)),
    )


def test_triangles_are_exact_with_hubs(spark, crowd):
    assert_rows(
        triangles.triangles(make_df(spark, EDGE_SCHEMA, crowd)), models.triangles(crowd)
    )


def test_sampled_triangle_estimate_is_within_tolerance_and_deterministic(spark):
    rng, users = random.Random(3), names("u", 400)
    edges = [
        (user, target)
        for user in users
        for target in users
        if user != target and rng.random() < 0.4
    ]
    estimate = triangles.estimate_triangles(make_df(spark, EDGE_SCHEMA, edges)).first()
    exact_count = len(models.triangles(edges))
    assert estimate.triangles != exact_count and estimate.triangles == pytest.approx(
        exact_count, rel=0.06
    )
    assert (
        triangles.estimate_triangles(
            make_df(spark, EDGE_SCHEMA, edges[::-1]).repartition(3)
        ).first()
        == estimate
    )


@pytest.mark.parametrize("prolific_likes", [0, 8, 30, 1000])
def test_similar_targets_are_exact_for_any_prolific_threshold(
    spark, crowd, prolific_likes
):
    result_df = similarity.find_similar_targets(
        make_df(spark, EDGE_SCHEMA, crowd), size=4, prolific_likes=prolific_likes
    )
    assert collect_sorted_rows(result_df) == sorted(models.similar_targets(crowd, 3, 4))


def random_likes(fans, targets, share):
    rng = random.Random(7)
    return [
        (fan, target)
        for fan in names("f", fans)
        for target in names("t", targets)
        if rng.random() < share
    ]


def test_similar_targets_prunes_candidate_pairs_for_overlapping_prolific_fans(spark):
    edges = random_likes(fans=30, targets=1000, share=0.3)
    candidate_pairs = []

    def record_pairs(pairs_df, words_df):
        candidate_pairs.extend(pairs_df.select("one", "other").collect())
        return count_shared(pairs_df, words_df)

    with patch.object(overlaps, "count_shared", record_pairs):
        result_df = similarity.find_similar_targets(
            make_df(spark, EDGE_SCHEMA, edges), size=3, prolific_likes=100
        )
    assert collect_sorted_rows(result_df) == sorted(models.similar_targets(edges, 3, 3))
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 80 * 1000


def test_similar_targets_are_exact_when_prolific_fans_exceed_sketch_bits(spark):
    edges = random_likes(fans=200, targets=100, share=0.2)
    result_df = similarity.find_similar_targets(
        make_df(spark, EDGE_SCHEMA, edges), prolific_likes=15
    )
    assert collect_sorted_rows(result_df) == sorted(
        models.similar_targets(edges, 3, 10)
    )


@pytest.mark.parametrize("min_jaccard", [0.3, 0.5, 1.0])
def test_similar_swipers_finds_all_pairs_meeting_jaccard_threshold(
    spark, crowd, min_jaccard
):
    identical_likes = [
        (f"twin {i}", target) for i in range(3) for target in names("u", 6)
    ]
    edges = crowd + identical_likes + [("half", target) for target in names("u", 12)]
    result_df = similarity.find_similar_swipers(
        make_df(spark, EDGE_SCHEMA, edges), 5, min_jaccard
    )
    assert collect_sorted_rows(result_df) == sorted(
        models.lookalikes(edges, 5, min_jaccard)
    )


def test_similar_swipers_prunes_candidate_pairs_when_all_targets_are_popular(spark):
    rng, hubs = random.Random(5), names("star", 100)
    targets_by_user = {user: rng.sample(hubs, 12) for user in names("u", 400)}
    targets_by_user |= {
        f"{user} twin": targets_by_user[user][:9] + rng.sample(hubs, 3)
        for user in names("u", 40)
    }
    edges = sorted(
        {
            (user, target)
            for user, targets in targets_by_user.items()
            for target in targets
        }
    )
    with patch.object(
        similarity, "count_shared", wraps=similarity.count_shared
    ) as count_shared_spy:
        actual = set(
            collect_sorted_rows(
                similarity.find_similar_swipers(
                    make_df(spark, EDGE_SCHEMA, edges), crowd=10
                )
            )
        )
    expected = models.lookalikes(edges, 10, 0.5)
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 30
    assert count_shared_spy.call_args.args[0].count() < 0.01 * len(targets_by_user) ** 2


def test_core_numbers_converges_quickly_on_long_chain_and_cleans_up_checkpoints(
    spark, steps
):
    edges = [
        *combinations(names("c", 4), 2),
        *pairwise(["c0000", *names("t", 1000)]),
        *make_cycle_edges(names("r", 50)),
    ]
    assert_rows(
        centrality.core_numbers(make_df(spark, EDGE_SCHEMA, edges)),
        flatten_results(models.core_numbers(edges)),
    )
    assert steps.call_count < 60
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("fragile-*"))


def test_exclusive_pairs_matches_sequential_reference_across_blocks(spark, crowd):
    rng = random.Random(6)
    likes = [(user, target, rng.randrange(50) * 1_000_000) for user, target in crowd]
    rows = [
        (user, target, True, 0, EPOCH + micros / 1e6 * SECOND, None, None, None)
        for user, target, micros in likes
    ]
    pairs_df = exclusive_pairs(make_df(spark, schemas.LAKE, rows), block_pairs=20).drop(
        "last_like_at"
    )
    assert_rows(pairs_df, [pair[:2] for pair in models.exclusive_pairs(likes)])


def test_exclusive_pairs_converges_quickly_on_long_chain_with_descending_timestamps(
    spark, steps
):
    chain = list(pairwise(names("u", 1000)))
    likes = [
        {
            "user_id": user,
            "target_id": target,
            "is_like": True,
            "ingest_time": EPOCH - i // 2 * SECOND,
        }
        for i, pair in enumerate(chain)
        for user, target in (pair, pair[::-1])
    ]
    assert_rows(
        exclusive_pairs(make_df(spark, schemas.LAKE, likes), 333).drop("last_like_at"),
        chain[::2],
    )
    assert steps.call_count <= 5


def test_community_detection_recovers_planted_communities_despite_global_hub(spark):
    rng = random.Random(4)
    groups = [names(f"pool {i} ", 25) for i in range(4)]
    edges = {
        (user, target)
        for group in groups
        for user in group
        for target in rng.sample(group, 12)
        if user != target
    }
    edges |= {(user, "star") for group in groups for user in group} | set(
        make_cycle_edges([group[0] for group in groups])
    )
    communities_df = detect_like_communities(
        make_df(spark, EDGE_SCHEMA, sorted(edges))
    ).filter("user_id <> 'star'")
    assert_rows(
        communities_df.select("user_id", "community_id"),
        [(user, group[0]) for group in groups for user in group],
    )


def test_community_detection_returns_best_assignment_once_modularity_stops_improving(
    spark, crowd
):
    iteration_metrics = []
    original_update = WorkingTable.update

    def record_quality(table, df, **metrics):
        original_update(table, df, **metrics)
        iteration_metrics.extend([table.measured] if "quality" in metrics else [])

    with patch.object(WorkingTable, "update", record_quality):
        labels = dict(
            detect_like_communities(make_df(spark, EDGE_SCHEMA, crowd))
            .select("user_id", "community_id")
            .collect()
        )
    degrees = Counter(user for edge in crowd for user in edge)
    internal_edge_count = sum(labels[user] == labels[target] for user, target in crowd)
    degree_product_sum = sum(
        degrees[a] * degrees[b]
        for a, b in combinations(degrees, 2)
        if labels[a] == labels[b]
    )
    quality_scores = [iteration["quality"] for iteration in iteration_metrics]
    assert 4 * len(crowd) * internal_edge_count - 2 * degree_product_sum == max(
        quality_scores
    )
    assert (
        iteration_metrics[-1]["restless"] == 0
        or max(quality_scores[-3:]) <= quality_scores[-4]
    )
