"""Test that incremental label updates yield the same communities as recounting all edges in every iteration."""

import math
import random
from collections import Counter, defaultdict
from itertools import count
from unittest.mock import patch

from requited import schemas
from requited.graph import communities, edges, parcels
from tests.helpers import assert_rows, make_df


def reference_pools(edge_list, initial_labels, step_hashes):
    adjacency = defaultdict(list)
    for src, dst in edge_list:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    best_labels, proposed_labels, best_quality, stalled_steps = (
        initial_labels,
        initial_labels,
        -math.inf,
        0,
    )
    for step in count():
        labels = {
            user: (
                proposed_labels[user]
                if step_hashes[user][step] < 80
                else best_labels[user]
            )
            for user in initial_labels
        }
        volume, gains = Counter(labels[user] for edge in edge_list for user in edge), {}
        for user, neighbours in adjacency.items():
            label_counts, degree = Counter(
                labels[neighbour] for neighbour in neighbours
            ), len(neighbours)
            gains[user] = {
                label: 2 * len(edge_list) * label_counts[label]
                - degree * (volume[label] - degree * (label == labels[user]))
                for label in sorted({*label_counts, labels[user]}, reverse=True)
            }
        stalled_steps += 1
        if (
            quality := sum(gains[user][labels[user]] for user in initial_labels)
        ) > best_quality:
            best_labels, best_quality, stalled_steps = labels, quality, 0
            proposed_labels = {
                user: max(user_gains, key=user_gains.get)
                for user, user_gains in gains.items()
            }
        if stalled_steps == 3 or best_labels == proposed_labels:
            return best_labels, step + 1


def test_incremental_communities_match_reference_across_buckets_and_hubs(
    spark, monkeypatch
):
    rng = random.Random(9)
    users = [f"u{index}" for index in range(120)]
    edge_list = {
        (user, target)
        for index, user in enumerate(users)
        for target in rng.sample(users[index % 6 :: 6], 3)
    }
    edge_list |= {(user, hub) for hub in users[:2] for user in rng.sample(users, 60)}
    edge_list = sorted((user, target) for user, target in edge_list if user != target)
    monkeypatch.setattr(edges, "_MAX_BUCKET_EDGES", 350)
    monkeypatch.setattr(parcels, "HUB_DEGREE", 30)
    edges_df = make_df(
        spark, schemas.columns(src=schemas.TEXT, dst=schemas.TEXT), edge_list
    )
    with patch.object(
        communities, "PoolLinks", wraps=communities.PoolLinks
    ) as full_count_spy:
        actual = communities.detect_like_communities(edges_df).select(
            "user_id", "community_id"
        )

    seeds_df = edges_df.selectExpr(
        "src", "shiftrightunsigned(xxhash64(src), 1) AS seed"
    ).distinct()
    seed_rows = seeds_df.selectExpr(
        "*", "transform(sequence(0, 99), step -> pmod(xxhash64(seed, step), 100))"
    ).collect()
    labels, num_steps = reference_pools(
        edge_list, *[{row[0]: row[index] for row in seed_rows} for index in (1, 2)]
    )
    assert_rows(
        actual,
        [
            (user, min(other for other in users if labels[other] == labels[user]))
            for user in users
        ],
    )
    assert full_count_spy.call_count < num_steps
