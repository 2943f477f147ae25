import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from requited.llm import jobs
from requited.llm.token_counts import with_token_counts
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    sample_dir,
    with_conflicting_columns,
    with_edge_case_rows,
)

FRAGMENTS = [*" \n\t\r\v\x1c\x85\u00a0\u1680\u2003\u2028\u3000\u0301", "  "]
FRAGMENTS += "'s it É Σ \u1100 \u1161 42 !? 語 😀 <|endoftext|>".split()


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def assert_counts_match_tokenizer(rows, name):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    for row in rows:
        assert row.n_tokens == len(
            tokenizer.encode(row.text or "", add_special_tokens=False).ids
        ), ascii(row.text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "sizes", [{}, {"table_slots": 7, "cache_slots": 5, "sample_bytes": 20_000}]
)
def test_counts_are_exact_regardless_of_table_and_cache_sizes(spark, name, sizes):
    rng = random.Random(2)
    texts = [
        generate_text(0, 50),
        generate_text(1, 30_000),
        *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(1500)),
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    counts_df = with_token_counts(
        with_conflicting_columns(make_documents(spark, rows)), name, **sizes
    )
    assert len(actual := counts_df.collect()) == len(rows)
    assert_counts_match_tokenizer(actual, name)
    assert_conflicting_columns_preserved(counts_df)
    assert "Exchange" not in get_query_plan(counts_df)


def test_empty_table(spark):
    assert (
        with_token_counts(make_documents(spark, []), jobs.TOKENIZER_FILE).collect()
        == []
    )


def test_rejects_tokenizer_that_does_not_split_on_word_boundaries(spark, tmp_path):
    tokenizer_config = json.loads(tokenizer_path(jobs.TOKENIZER_FILE).read_text())
    (tmp_path / "uncut.json").write_text(
        json.dumps({**tokenizer_config, "pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="end of every word"):
        with_token_counts(make_documents(spark, []), str(tmp_path / "uncut.json"))


def test_job_reports_token_counts_byte_counts_and_limit_flag(spark):
    docs = jobs.read_table(spark, sample_dir(), "documents")
    rows = jobs.token_counts(spark, sample_dir()).join(docs, "doc_id").collect()
    assert_counts_match_tokenizer(rows, jobs.TOKENIZER_FILE)
    assert all(
        (row.n_bytes, row.over_limit) == (len(row.text.encode()), row.n_tokens > 2048)
        for row in rows
    )
