"""Quality filtering with two base rules, followed by a hashed n-gram log-likelihood ratio against trusted text.

Unigrams and bigrams are hashed into buckets and counted over the full trusted and raw corpora. A document's score is
the mean of ``log(p_trusted / p_raw)`` over its n-grams: near 0 for text that resembles the trusted corpus, and
strongly negative for text found only in the raw corpus. Filtering uses a fixed threshold rather than a quota, so
nothing is dropped from a clean corpus.

N-grams are extracted from two feature views, each with its own multinomials: words and word shapes (case, digits,
punctuation, and whether a word repeats the previous one). Shapes need little training data and generalise across
topics and languages. The score is capped at the word-only mean, so spam cannot pass on normal casing and
punctuation. Word n-grams are downweighted to count once across a text's exact and near duplicates, which would
otherwise make them look untrusted.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.llm.frames import (
    MAX_BROADCAST_IDS,
    map_text_chunks,
    sum_vectors,
    with_struct_fields,
)
from requited.llm.text_stats import SYMBOLS, TextStats
from requited.llm.words import Words, chunk_texts, mix64, window_hashes
from requited.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_LOG_RATIO = -0.5

_WORD_VIEW = 0
_BUCKET_BITS = 16
_PSEUDO_COUNT = 2.0
# Maximum absolute log ratio for a word n-gram and a shape n-gram, respectively. The word limit is lower because a
# clean text that is heavily duplicated in the raw corpus makes its own words look untrusted.
_MAX_EVIDENCE = np.array([[0.7], [4.0]])
# MinHash signature length and words per shingle. Texts are near duplicates if they share any MinHash value.
_MIN_HASHES, _PASSAGE_WORDS = 4, 5
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(0x80, 0x100)),
        b"X" * 26 + b"0" * 10 + b"x" * (26 + 0x80),
    ),
    np.uint8,
)
_VERDICT_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "log_ratio": "double",
}


def fit_log_ratios(raw: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Compute the clipped log ratio of every bucket (1 MB in total). All are 0 if ``trusted`` contains no words.

    Raw counts are scaled to the trusted total before smoothing, so rare n-grams get little weight at any corpus size.
    """
    trusted_counts = _bucket_counts(trusted)
    raw_counts = _bucket_counts(raw)
    scaled = (
        raw_counts
        * trusted_counts.sum(axis=1, keepdims=True)
        / np.maximum(raw_counts.sum(axis=1, keepdims=True), 1)
    )
    log_ratios = np.log((trusted_counts + _PSEUDO_COUNT) / (scaled + _PSEUDO_COUNT))
    return np.clip(log_ratios, -_MAX_EVIDENCE, _MAX_EVIDENCE).ravel()


def with_quality_verdict(
    docs: DataFrame, trusted: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add each document's statistics, its ``log_ratio`` against the ``text`` of ``trusted``, and pass/fail flags.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` of their words
    in repeated windows. Other texts are ``kept`` if their log ratio is at least ``min_log_ratio``. Texts with no words
    score 0 and fail.
    """
    return with_struct_fields(
        docs, _build_verdict_column(docs, trusted, min_log_ratio), list(_VERDICT_FIELDS)
    )


def filter_by_quality(
    docs: DataFrame, trusted: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that :func:`with_quality_verdict` marks as ``kept``, preserving the input schema."""
    return docs.filter(_build_verdict_column(docs, trusted, min_log_ratio)["kept"])


def _build_verdict_column(
    docs: DataFrame, trusted: DataFrame, min_log_ratio: float
) -> Column:
    log_ratios = docs.sparkSession.sparkContext.broadcast(fit_log_ratios(docs, trusted))

    def evaluate_quality(texts: pa.Array) -> pa.Array:
        stats = TextStats(Words(texts))
        sums, ngram_counts = np.zeros((2, len(_MAX_EVIDENCE), len(texts)))
        for view, text_idx, buckets in _ngram_buckets(stats):
            sums[view] += np.bincount(text_idx, log_ratios.value[buckets], len(texts))
            ngram_counts[view] += np.bincount(text_idx, minlength=len(texts))
        word_scores = sums[_WORD_VIEW] / np.maximum(ngram_counts[_WORD_VIEW], 1)
        scores = np.minimum(
            word_scores, sums.sum(axis=0) / np.maximum(ngram_counts.sum(axis=0), 1)
        )
        n_words = stats.words.counts
        n_repeated = stats.repeated_words()
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        counts = [
            n_words,
            stats.word_chars(),
            stats.count_of(SYMBOLS),
            stats.duplicate_lines(),
            n_repeated,
        ]
        passed = ~base_failed & (scores >= min_log_ratio)
        return pa.StructArray.from_arrays(
            [*counts, base_failed, passed, scores], list(_VERDICT_FIELDS)
        )

    return map_text_chunks(
        evaluate_quality,
        ", ".join(f"{name} {dtype}" for name, dtype in _VERDICT_FIELDS.items()),
    )


def _shape_hashes(stats: TextStats) -> np.ndarray:
    """Hash each word's shape: the classes of its first and last two bytes, and whether it repeats the previous word."""
    data = stats.words.data
    first_pos = stats.words.starts
    last_pos = stats.words.ends - 1
    shapes = stats.echoes().astype(np.uint64)
    for pos in (
        first_pos,
        np.minimum(first_pos + 1, last_pos),
        np.maximum(last_pos - 1, first_pos),
        last_pos,
    ):
        shapes = shapes << 8 | _SHAPE_OF_BYTE[data[pos]]
    return mix64(shapes)


def _ngram_buckets(stats: TextStats) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(view, text indices, buckets)`` for the n-grams of each view and length."""
    views = stats.hashes, _shape_hashes(stats)
    for length in (1, 2):
        starts = stats.words.window_starts(length)
        for view, hashes in enumerate(views):
            buckets = (
                window_hashes(hashes, length)[starts] >> (64 - _BUCKET_BITS)
            ).view(np.int64)
            yield view, stats.words.owners[starts], buckets + (view << _BUCKET_BITS)


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature: the minimum shingle hash in each non-empty hash bin."""
    stats = TextStats(Words(texts))
    sentinel = np.iinfo(np.int64).max
    signatures = np.full((len(texts), _MIN_HASHES), sentinel)
    if len(starts := stats.words.window_starts(_PASSAGE_WORDS)):
        hashes = window_hashes(stats.hashes, _PASSAGE_WORDS)[starts].view(np.int64)
        np.minimum.at(
            signatures.ravel(),
            stats.words.owners[starts] * _MIN_HASHES + hashes % _MIN_HASHES,
            hashes,
        )
    offsets = np.append(0, np.cumsum((signatures != sentinel).sum(axis=1)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), signatures[signatures != sentinel]
    )


def _with_duplicate_counts(docs: DataFrame) -> DataFrame:
    """Return each ``text`` with its number of ``copies``, including near duplicates.

    Texts are shuffled only if the duplicate counts are too large to broadcast.
    """
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    sketches = materialize(
        texts.select(
            "text_hash", map_text_chunks(_min_hashes, "array<long>").alias("keys")
        ),
        "sketches",
    )
    keys = sketches.select("text_hash", F.explode("keys").alias("key"))
    dup_keys = keys.groupBy("key").count().filter(F.col("count") > 1)
    counts = materialize(
        keys.join(dup_keys, "key")
        .groupBy("text_hash")
        .agg(F.max("count").alias("copies")),
        "copies",
    )
    joined = texts.join(
        F.broadcast(counts) if counts.count() <= MAX_BROADCAST_IDS else counts,
        "text_hash",
        "left",
    )
    return joined.select("text", F.coalesce("copies", F.lit(1)).alias("copies"))


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    n_buckets = len(_MAX_EVIDENCE) << _BUCKET_BITS

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        weights = 1 / batch["copies"].to_numpy()
        for texts in chunk_texts(batch["text"]):
            for view, text_idx, buckets in _ngram_buckets(TextStats(Words(texts))):
                yield np.bincount(
                    buckets,
                    weights[text_idx] if view == _WORD_VIEW else None,
                    n_buckets,
                )
            weights = weights[len(texts) :]

    # The last digits of a floating-point sum depend on summation order; casting to float32 discards them.
    counts = sum_vectors(_with_duplicate_counts(docs), count_ngrams, n_buckets).astype(
        np.float32
    )
    return counts.astype(float).reshape(len(_MAX_EVIDENCE), -1)
