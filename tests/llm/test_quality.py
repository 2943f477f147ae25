import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from requited.llm import jobs
from requited.llm.quality_classifier import QuadraticDiscriminant, quality_scores
from requited.llm.quality_rules import filter_by_quality, with_quality_verdict
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    sample_dir,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def junk(seed):
    """Generate deliberately corrupted text that still passes the base quality rules."""
    words = generate_text(f"junk {seed}", 80).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def reference_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def test_statistics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(5)
    texts = [
        "".join(
            rng.choices(
                ["a ", "b ", "é\n", "\n", " \r\n", "<#> "], [9, 9, 1, 1, 1, 1], k=90
            )
        )
        for _ in range(80)
    ]
    rows = with_edge_case_rows(list(enumerate([*texts, generate_text("long", 60_000)])))
    docs = with_conflicting_columns(make_documents(spark, rows))
    verdicts_df = with_quality_verdict(docs, docs.filter("doc_id < 40"))
    assert len(actual := verdicts_df.collect()) == len(rows)
    for row in actual:
        assert reference_statistics(row.text).items() <= row.asDict().items()
        assert row.kept == (not row.base_failed and row.log_ratio >= -0.5)
    assert_conflicting_columns_preserved(verdicts_df)
    assert "Exchange" not in get_query_plan(verdicts_df)


def test_log_ratio_rejects_junk_and_keeps_untrusted_clean_duplicates(spark):
    clean = [generate_text(seed, 100) for seed in range(150)] + [
        generate_text("copied", 100)
    ] * 90
    docs = make_documents(spark, enumerate([*clean, *map(junk, range(30))]))
    assert sorted(
        row.doc_id
        for row in filter_by_quality(docs, docs.filter("doc_id < 50")).collect()
    ) == list(range(240))
    assert filter_by_quality(docs, docs.limit(0)).count() == 270


def test_word_features_reject_spam_and_keep_clean_duplicates(spark):
    # Synthetic keyword spam with the capitalization and punctuation of normal prose.
    rng = random.Random(7)
    keywords = (
        "casino jackpot bonus cheap pills loans prize click offer cash win".split()
    )

    def replace_with_keyword(match):
        keyword = rng.choice(keywords)
        return keyword.capitalize() if match[0].istitle() else keyword

    spam = [
        re.sub(r"\w+", replace_with_keyword, generate_text(f"spam {seed}", 100))
        for seed in range(40)
    ]
    words = generate_text("edited", 100).split()
    near_duplicates = [
        " ".join([*words[:i], "wenry", *words[i + 1 :]]) for i in range(90)
    ]
    clean = (
        [generate_text(seed, 100) for seed in range(150)]
        + [generate_text("copied", 100)] * 90
        + near_duplicates
    )
    docs = make_documents(spark, enumerate([*clean, *spam]))
    verdicts = with_quality_verdict(docs, docs.filter("doc_id < 100")).collect()
    assert not any(row.base_failed for row in verdicts)
    assert sorted(row.doc_id for row in verdicts if row.kept) == list(range(len(clean)))


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    assert filter_by_quality(empty_df, empty_df).collect() == []
    assert (
        quality_scores(empty_df, table(spark, LABEL_SCHEMA, [(1, 1)])).collect() == []
    )


def test_rules_agree_with_held_out_labels(spark):
    docs, labels = (
        jobs.read_table(spark, sample_dir(), name) for name in ("documents", "labels")
    )
    verdicts_df = with_quality_verdict(
        docs, jobs.filter_labelled_good(docs, labels.filter("doc_id % 2 = 0"))
    )
    held_out = (
        verdicts_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in held_out if row.quality]) >= 0.99
    assert np.mean([row.kept for row in held_out if not row.quality]) <= 0.1
    assert jobs.quality_verdicts(spark, sample_dir()).count() == docs.count()


def test_discriminant_matches_reference_formula(spark):
    rng = np.random.default_rng(6)
    classes = [
        rng.normal(size=(size, 3)) @ rng.normal(size=(3, 3)) + shift
        for size, shift in ((300, 0), (500, 1))
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    training_df = table(
        spark,
        pa.schema({"features": pa.list_(pa.float64()), "label": pa.int32()}),
        rows,
    )
    model = QuadraticDiscriminant.fit(training_df, 3, pooling=0.2, shrinkage=0.1)
    test_points = rng.normal(size=(20, 3))

    class_covariances = [np.cov(points.T, bias=True) for points in classes]
    pooled = (300 * class_covariances[0] + 500 * class_covariances[1]) / 800
    variances = np.diag(np.concatenate(classes).var(axis=0))
    log_densities = []
    for points, covariance in zip(classes, class_covariances):
        regularized = 0.9 * (0.8 * covariance + 0.2 * pooled) + 0.1 * variances
        centred = test_points - points.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(regularized) * centred).sum(axis=1)
        log_densities.append(
            np.log(len(points) + 1)
            - (squared_distances + np.linalg.slogdet(regularized)[1]) / 2
        )
    assert model.log_odds(test_points) == pytest.approx(
        log_densities[1] - log_densities[0], abs=1e-3
    )


def test_classifier_handles_edge_case_rows_and_labels(spark):
    rows = with_edge_case_rows(
        [
            (doc_id, junk(doc_id) if doc_id % 4 == 0 else generate_text(doc_id, 80))
            for doc_id in range(400)
        ]
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (777, 0),
    ]
    scores = quality_scores(
        with_conflicting_columns(make_documents(spark, rows)),
        table(spark, LABEL_SCHEMA, labels),
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all(
        (row.score >= 0.3) == (row.doc_id % 4 > 0)
        for row in scores
        if row.doc_id in range(300, 400)
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_documents(spark, [(1, generate_text(1, 30)), (2, None), (3, junk(3))])
    assert [
        row.score
        for row in quality_scores(docs, table(spark, LABEL_SCHEMA, labels)).collect()
    ] == pytest.approx([score] * 3)


def test_held_out_accuracy(spark):
    labels = jobs.read_table(spark, sample_dir(), "labels")
    rows = (
        jobs.quality_predictions(spark, sample_dir()).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )
