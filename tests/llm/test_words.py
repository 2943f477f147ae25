import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from requited.llm import frames
from requited.llm.words import CHUNK_BYTES, Words, chunk_texts, window_hashes
from tests.helpers import get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, words_of

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("ab é\n\t\0\u00a0", max_size=40)
    | st.sampled_from(EDGE_CASE_TEXTS),
    max_size=6,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_splitting_matches_reference_regex(texts):
    words = Words(pa.array(texts, pa.string()))
    assert words.strings(words.starts, words.ends) == [
        word for text in texts for word in words_of(text)
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


@given(TEXTS_STRATEGY, st.integers(1, 7))
@settings(deadline=None)
def test_window_hashes_are_equal_iff_windows_are_equal(texts, length):
    words = Words(pa.array(texts, pa.string()))
    windows = [
        tuple(doc_words[i : i + length])
        for doc_words in map(words_of, texts)
        for i in range(len(doc_words) - length + 1)
    ]
    hashes = window_hashes(words.hashes(), length)[words.window_starts(length)].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "\0" * size for size in range(1, 20)
    ]
    assert len(np.unique(Words(pa.array(variants)).hashes())) == len(variants)


def test_chunks_are_bounded_and_preserve_all_texts():
    texts = pa.array([None, "a" * (3 * CHUNK_BYTES), *["b" * (CHUNK_BYTES // 10)] * 35])
    chunks = list(chunk_texts(texts))
    assert pa.concat_arrays(chunks) == texts
    assert max(map(len, chunks)) <= 11


def test_large_id_list_is_not_broadcast(spark, monkeypatch):
    docs = make_documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    ids_df = spark.range(2, 9_000_000).toDF("doc_id")
    filtered_df = frames.filter_by_doc_ids(docs, ids_df)
    assert "Broadcast" not in get_query_plan(filtered_df)
    assert "Broadcast" in get_query_plan(
        frames.filter_by_doc_ids(docs, ids_df.filter("doc_id < 9"))
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 1)
    assert [
        row.text
        for row in frames.filter_by_doc_ids(docs, ids_df.filter("doc_id < 9")).collect()
    ] == ["b"]
