import random
from collections import Counter

import numpy as np
import pytest

from requited.llm import jobs, mixing
from requited.llm.mixing import (
    Mixture,
    ShardSampler,
    compute_capped_targets,
    permute,
    source_names,
)
from tests.llm.corpora import (
    make_documents,
    generate_text,
    collect_multiset,
    sample_dir,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)


@pytest.mark.parametrize(
    ("sizes", "weights", "total", "targets"),
    [
        ([100, 100], [3, 1], 200, [150, 50]),
        ([10, 40, 150], [5, 2, 1], 300, [20, 80, 200]),
        ([10, 0, 50], [1, 1, 0], 90, [20, 0, 0]),
    ],
)
def test_capped_targets_redistribute_excess(sizes, weights, total, targets):
    assert compute_capped_targets(
        np.array(sizes), np.array(weights), total, 2
    ).tolist() == pytest.approx(targets)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permute_returns_permutation_for_each_key(size):
    orders = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (11, 99)
    ]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(size))
    assert size < 16 or sorted(orders[0]) != orders[0] != orders[1]


def test_shard_sampling_is_random_with_exact_source_totals():
    sizes = np.array([50_003, 0, 20_000, 7])
    word_targets = np.array([100_006, 0, 31_234, 10])
    sampler = ShardSampler(sizes, word_targets, block_words=10, shard_blocks=80, seed=1)
    shards = [sampler.slots(shard).to_pylist() for shard in range(sampler.shards)]
    slots = [slot for shard in shards for slot in shard]
    for source, word_target in enumerate(word_targets):
        assert (
            sum(slot["n_words"] for slot in slots if slot["source_number"] == source)
            == word_target
        )
    assert len(
        {(slot["source_number"], slot["epoch"], slot["block"]) for slot in slots}
    ) == len(slots)
    assert all(
        sorted(slot["slot"] for slot in shard) == list(range(len(shard)))
        and 78 <= len(shard) <= 81
        for shard in shards
    )
    first_source_counts = [
        sum(slot["source_number"] == 0 for slot in shard) for shard in shards
    ]
    assert np.std(first_source_counts) == pytest.approx(
        (80 * 0.76 * 0.24) ** 0.5, rel=0.25
    )


def test_block_contents_match_reported_usage(spark):
    rng = random.Random(7)
    sizes = [rng.choice([0, 1, 7, 16, 40, 300]) for _ in range(120)]
    sources = rng.choices(["big", "small", "é", None], [9, 1, 2, 2], k=120)
    rows = [
        (
            doc_id,
            "\n".join(f"{doc_id}:{i}" for i in range(sizes[doc_id])),
            sources[doc_id],
        )
        for doc_id in range(120)
    ]
    weights = {"big": 1, "small": 5, None: 0.3}
    mixture = Mixture(
        make_documents(spark, rows), weights, scale=1.2, block_words=16, shard_blocks=20
    )
    blocks = mixture.blocks().collect()
    usage = mixture.usage().collect()

    word_counts = Counter(word for block in blocks for word in words_of(block.text))
    assert max(word_counts.values()) == 2
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == +Counter({row.doc_id: row.taken for row in usage})
    for block in blocks:
        word_doc_ids = [int(word.split(":")[0]) for word in words_of(block.text)]
        assert len(word_doc_ids) == block.n_words and {
            sources[doc_id] for doc_id in word_doc_ids
        } == {block.source}
        assert block.doc_ids == list(
            dict.fromkeys(word_doc_ids)
        ) and block.doc_starts == list(map(word_doc_ids.index, block.doc_ids))
    assert sum(block.n_words < 16 for block in blocks) <= 2 * len(weights)
    for source, target in {(row.source, row.target) for row in usage}:
        assert sum(row.taken for row in usage if row.source == source) == round(target)
        assert (target == 0) == (source == "é")

    reordered_mixture = Mixture(
        make_documents(spark, rows[::-1], partitions=1),
        weights,
        scale=1.2,
        block_words=16,
        shard_blocks=20,
    )
    assert sorted(reordered_mixture.blocks().collect()) == sorted(blocks)


def test_edge_case_rows(spark):
    rows = with_edge_case_rows(
        [
            (1, generate_text(1, 50_000), "b"),
            (2, generate_text(2, 900), "B"),
            (3, None, "empty"),
            (4, "a b", ""),
        ]
    )
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert source_names(docs) == ["", "B", "b", "empty", None]
    mixture = jobs.standard_mixture(docs)
    usage = mixture.usage()
    assert collect_multiset(usage, "doc_id", "size") == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    assert usage.filter("taken > 2 * size").isEmpty()
    assert sum(
        len(words_of(block.text)) for block in mixture.blocks().collect()
    ) == sum(row.taken for row in usage.collect())


def test_empty_table(spark):
    mixture = jobs.standard_mixture(make_documents(spark, []))
    assert mixture.usage().collect() == mixture.blocks().collect() == []


def test_too_many_sources_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources"):
        source_names(make_documents(spark, [(1, "a", "x"), (2, "b", "y")]))


def test_job_meets_every_target(spark):
    rows = jobs.source_mix(spark, sample_dir()).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(
        row.taken <= 2 * row.size and row.target <= 2 * row.source_size for row in rows
    )
    assert all(
        abs(sum(row.taken for row in rows if row.source == name) - target) <= 0.5
        for name, target in targets.items()
    )
