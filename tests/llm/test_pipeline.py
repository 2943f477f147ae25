from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from requited.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)


def write_auxiliary_tables(data_dir, benchmark_text):
    pq.write_table(
        pa.table({"doc_id": range(10, 30), "quality": [1] * 20}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    passage = generate_text("passage", 60)
    write_auxiliary_tables(tmp_path, benchmark_text)
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)} | {
        2: generate_text(2, 20_000)
    }
    # Document 100 is deliberately corrupted for the test.
    texts[100] = "### ".join(generate_text(100, 300).split())
    texts |= {
        101: texts[3],
        102: texts[2] + " again",
        103: f"{passage} {generate_text(103, 90)}",
    }
    texts |= {
        104: f"{generate_text(104, 90)}\n{passage}",
        105: f"{generate_text(105, 90)} {benchmark_text}",
        106: " ".join(texts[4].split()[:70]),
    }
    rows = with_edge_case_rows(
        [(doc_id, text, f"source {doc_id % 4}") for doc_id, text in texts.items()]
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    )

    def count_doc_ids(df):
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    removed_ids_by_stage = [
        [100, *range(9000, 9010)],
        [101, 102, 0, None],
        [106],
        [105],
    ]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        output_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert (output_df.dtypes, count_doc_ids(docs) - count_doc_ids(output_df)) == (
            docs.dtypes,
            Counter(removed_ids),
        ), name
        docs = output_df
    final_rows = docs.collect()
    assert {row.doc_id: row.text for row in final_rows if row.doc_id} == {
        **{doc_id: texts[doc_id] for doc_id in [*range(1, 40), 103]},
        104: generate_text(104, 90),
    }
    assert all(row.n_chars == len(row.text) for row in final_rows)
    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert (
        abs(
            sum(block.n_words for block in blocks)
            - 1.5 * sum(len(words_of(row.text)) for row in final_rows)
        )
        < 3
    )


def test_empty_corpus_produces_empty_mixture(spark, tmp_path):
    write_auxiliary_tables(tmp_path, "an item")
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
