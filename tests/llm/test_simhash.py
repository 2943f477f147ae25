import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from requited.llm import jobs
from requited.llm.hamming_search import (
    ProbePlan,
    allocate_thresholds,
    find_spanning_edges,
)
from requited.llm.simhash import drop_near_duplicates, near_duplicate_groups
from requited.session import temporary_settings
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    collect_multiset,
    sample_dir,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def brute_force_clusters(fingerprints, max_distance):
    return connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= max_distance
        ],
    )


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = brute_force_clusters(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_id is not None and other_fingerprint in clusters[fingerprint]
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def make_fingerprint_df(spark, fingerprints):
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    return spark.createDataFrame(pa.table({"fingerprint": signed})).coalesce(3)


@pytest.mark.parametrize(
    ("max_distance", "partitions", "bucket_rows"),
    [(2, None, 512), (2, None, 40), (2, 2, 512), (3, 5, 100), (1, 1, 512)],
)
def test_spanning_edges_match_brute_force_clusters(
    spark, max_distance, partitions, bucket_rows
):
    rng = random.Random(3)
    fingerprints = {0, 2**63, 2**64 - 1}
    for size in (400, *[8] * 40):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for _ in range(size)
        }
    edges = find_spanning_edges(
        make_fingerprint_df(spark, fingerprints), max_distance, partitions, bucket_rows
    ).collect()
    assert connected_components(
        fingerprints, [(src % 2**64, dst % 2**64) for src, dst in edges]
    ) == brute_force_clusters(fingerprints, max_distance)


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(4, 4, 50)) ** 3, axis=1
    )
    thresholds = allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(4), repeat=4) if sum(allocation) == 3
    ]
    for row in range(50):
        assert tuple(thresholds[:, row] + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(4), allocation, row].sum(),
        )


def test_correlated_bits_are_grouped_in_an_unprobed_partition(spark):
    rng = random.Random(4)
    correlated_bits = list(range(0, 64, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = {
        rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(4000)
    }
    plan = ProbePlan.fit(make_fingerprint_df(spark, fingerprints), 2)
    assert sorted(plan.partitions[0]) == correlated_bits
    thresholds = plan.thresholds(np.array(list(fingerprints), np.uint64).view(np.int64))
    assert {tuple(column) for column in thresholds.T.tolist()} <= {
        (-1, 0, 1),
        (-1, 1, 0),
    }


def test_edge_case_rows(spark):
    long_text = generate_text("long", 70_000)
    rows = with_edge_case_rows(
        [
            (5, long_text),
            (4, generate_text(4, 30)),
            (7, f"{long_text} more"),
            (6, long_text.replace("ba", "BA")),
            (-1, "ONE"),
        ]
    )
    docs = with_conflicting_columns(make_documents(spark, rows))
    expected = Counter(expected_groups(rows))
    groups = near_duplicate_groups(docs).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, component_id in expected if doc_id == component_id
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\(\S*document_#",
                    get_query_plan(deduplicated_df.select("text")),
                )
            )
            == 2
        )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark):
    rows = (
        jobs.read_table(spark, sample_dir(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_groups(rows)
    )
    assert collect_multiset(jobs.near_duplicates(spark, sample_dir()), "*") == expected
