import math
import random
from collections import Counter

import duckdb
import pytest

from requited.llm import jobs, substring_dedup
from requited.llm.substring_dedup import (
    drop_repeats,
    find_longest_repeats,
    remove_repeats,
)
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


def brute_force_deduplicate(rows, window):
    ranked = [
        (doc_id, math.inf if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in sorted(ranked, key=lambda row: row[1]):
        for i in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window]), rank)
    for doc_id, rank, words in ranked:
        repeat_starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank
        ]
        removed_indices = {
            i + offset for i in repeat_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize(("window", "first_length"), [(13, 4), (5, 1), (3, 4)])
def test_remove_repeats_matches_brute_force(spark, window, first_length):
    rng = random.Random(window)
    shared_words = generate_text("shared", 120).split()
    texts = [generate_text("long", 40_000), generate_text("copied", 80)]
    for seed in range(60):
        start = rng.randrange(100)
        shared_span = shared_words[start : start + rng.randint(window - 1, window + 6)]
        texts.append(
            "\n ".join(
                [
                    *generate_text(seed, rng.randint(0, 9)).split(),
                    *shared_span,
                    *rng.choices("ab", k=30),
                ]
            )
        )
    ids = rng.sample(range(-50, 50), len(texts))
    rows = with_edge_case_rows(
        [*zip(ids, texts), (9500, "echo " * 20), (9501, texts[0][9000:20_000])]
    )
    deduplicated_df = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows)), window, first_length
    )
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words_of(row.text)))
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(brute_force_deduplicate(rows, window))
    assert_conflicting_columns_preserved(deduplicated_df)


def test_drop_repeats_preserves_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b c"),
        (2, "x\n\ny a b c\tz"),
        (3, "a b c\nrest"),
        (4, " a  b c "),
        (5, None),
        (6, " b c \n"),
    ]
    deduplicated_df = drop_repeats(make_documents(spark, rows), window=3)
    assert dict(collect_multiset(deduplicated_df, "doc_id", "text").keys()) == {
        1: "a b c",
        2: "x\n\ny\tz",
        3: "rest",
        5: None,
        6: " b c \n",
    }
    assert get_query_plan(deduplicated_df).count("ArrowEvalPython") == 1


def test_window_length_doubles_until_no_candidates_remain(spark):
    words = generate_text("passage", 20).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:17])),
        (3, " ".join(words[10:15])),
        (4, generate_text("other", 20)),
    ]
    assert collect_multiset(
        find_longest_repeats(make_documents(spark, rows), 4), "*"
    ) == Counter([(1, 16), (2, 16), (3, 4)])


def test_stops_early_when_no_repeats_remain(spark, monkeypatch):
    lengths = []
    original_narrow = substring_dedup._narrow
    monkeypatch.setattr(
        substring_dedup,
        "_narrow",
        lambda *args: lengths.append(args[1].length) or original_narrow(*args),
    )
    assert (
        remove_repeats(
            make_documents(
                spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50))]
            ),
            50,
        )
        .filter("n_removed > 0")
        .isEmpty()
    )
    assert lengths == [4]


def test_empty_table(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_dir()}/documents.parquet'"
        )
        expected = Counter(connection.sql(jobs.REPEATED_SUBSTRINGS_SQL).fetchall())
    assert (
        collect_multiset(jobs.repeated_substrings(spark, sample_dir()), "*") == expected
    )
