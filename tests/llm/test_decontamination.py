import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from requited.llm import jobs
from requited.llm.decontamination import closest_match, decontaminate, with_leaks
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    collect_multiset,
    sample_dir,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def reference_substring_edit_distance(pattern, text):
    """Return the edit distance and end offset of the closest substring, using standard dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
@settings(deadline=None)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_match(pattern, text) == reference_substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 200])
def test_leak_detection_matches_brute_force(spark, index_bytes):
    rng = random.Random(1)
    items = [rng.choices("abcdef", k=size) for size in (4, 5, 9, 10, 14, 25, 40, 70)]

    def mutate_and_pad(item):
        mutated = list(item)
        for _ in range(rng.randint(0, len(item) // 3)):
            position = rng.randrange(len(mutated))
            mutated[position : position + rng.randint(0, 1)] = rng.choices(
                "abxy", k=rng.randint(0, 1)
            )
        prefix, suffix = (
            rng.choices("abcdef", k=rng.choice([0, 30])) for _ in range(2)
        )
        return prefix + mutated + suffix

    texts = [mutate_and_pad(item) for item in items for _ in range(12)]
    docs_df = make_documents(spark, enumerate(map(" ".join, texts)))
    rows = with_leaks(
        docs_df,
        table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items))),
        0.2,
        index_bytes,
    ).collect()
    for row in rows:
        matches = [
            (
                reference_substring_edit_distance(item, texts[row.doc_id]),
                item_id,
                len(item),
            )
            for item_id, item in enumerate(items)
        ]
        expected = [
            (edits, item_id, size, end)
            for (edits, end), item_id, size in matches
            if edits <= size // 5
        ]
        assert [tuple(leak) for leak in row.leaks] == sorted(expected)
    assert 0 < sum(not row.leaks for row in rows) < len(rows)


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    items = [
        (1, "What is the capital of Côte d'Ivoire, and why?"),
        (2, "日本の首都はどこですか。"),
    ]
    texts = [
        "Quiz:\nWHAT is\u00a0the “capital” of CÔTE D’IVOIRE – and why",
        "質問「日本の首都はどこだすか」です",
        "What is it?",
    ]
    clean_df = decontaminate(
        make_documents(spark, enumerate(texts)), table(spark, ITEM_SCHEMA, items)
    )
    assert [row.doc_id for row in clean_df.collect()] == [2]


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 30)
    rows = with_edge_case_rows(
        [
            (1, f"{generate_text(1, 60_000)} {item}"),
            (2, item),
            (3, item[: len(item) // 2]),
        ]
    )
    items_df = table(
        spark, ITEM_SCHEMA, [(None, item), (None, item), (1, None), (2, ""), (3, "?!")]
    )
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    clean_df = decontaminate(docs_df, items_df)
    expected_df = docs_df.filter(~docs_df.text.contains(item).eqNullSafe(True))
    assert collect_multiset(clean_df, "doc_id", "text") == collect_multiset(
        expected_df, "doc_id", "text"
    )
    assert_conflicting_columns_preserved(clean_df)
    assert {len(row.leaks) for row in with_leaks(docs_df, items_df).collect()} == {0, 1}
    assert "Exchange" not in get_query_plan(clean_df)


def test_empty_tables(spark):
    assert (
        decontaminate(
            make_documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "a b")])
        ).count()
        == 0
    )
    assert (
        decontaminate(
            make_documents(spark, [(1, "a b")]), table(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )


def test_job_flags_documents_containing_benchmark_items(spark):
    items = [
        row.text for row in jobs.read_table(spark, sample_dir(), "benchmark").collect()
    ]
    docs = jobs.read_table(spark, sample_dir(), "documents").collect()
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, sample_dir())
        .filter("contaminated")
        .collect()
    }
    assert flagged_ids and flagged_ids == {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
