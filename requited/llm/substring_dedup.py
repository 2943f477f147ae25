"""Substring deduplication by iteratively doubling the window length.

A window of words (an n-gram) can repeat only if every shorter window inside it does. Each level therefore finds the
repeated windows of one length and outputs only the candidate spans that consist of them. The next level searches
just those spans for windows twice as long, and so on until no candidates remain.

Within a level, spans are hash-partitioned into shards of bounded size. A shard looks up each of its distinct windows
once, so a passage shared by a third of the corpus costs one entry per shard. Lookup requests are shuffled as packed
arrays to hash-range buckets, which respond with one duplicate flag per window.

A level that only prunes candidates sends 32 bits per window; a collision just passes a false positive to the next
level. A level whose result is reported sends 96 bits, in addition to those that select the bucket.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.llm.frames import document_key, total_text_bytes, unique_column_name
from requited.llm.words import Words, chunk_texts, window_hashes
from requited.sources.scratch import WorkingTable

SHARD_BYTES = 4 << 20

_STRETCHES = "doc_id long, text_hash long, first_word long, n_words long, text string"
_QUESTIONS = "bucket int, asker int, keys binary, checks binary, first_ids binary"
_ANSWERS = "asker int, bucket int, repeated binary"
_LAST_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _Level:
    """Settings for one pass: find repeated windows of ``length`` words and keep spans of at least ``min_words``."""

    length: int
    min_words: int
    exact: bool = False
    # Whether to keep a window in the document with the smallest id and flag it only in the other documents.
    spares_first: bool = False


def find_repeated_spans(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the spans whose every ``window`` consecutive words also occur in a document with a smaller ``doc_id``.

    Each row has the ``doc_id``, the ``text_hash``, the span's zero-based ``first_word`` and its ``n_words``. Spans
    within a document can overlap. Window lengths double from ``first_length`` and are capped at ``window``: longer
    repeats consist of such windows, so further levels would not cover any more words.

    A worker needs about 25 times ``shard_bytes`` of memory. For terabyte-scale input, raise it as far as memory
    allows: with fewer shards, more windows are packed into each shuffled row.
    """
    lengths = [
        *takewhile(
            lambda length: length < window, _doubling_lengths(min(first_length, window))
        ),
        window,
    ]
    levels = [_Level(length, next_length) for length, next_length in pairwise(lengths)]
    *_, (_, spans) = _iter_level_spans(
        docs,
        [*levels, _Level(window, window, exact=True, spares_first=True)],
        shard_bytes,
    )
    return spans.drop("text")


def find_longest_repeats(
    docs: DataFrame, first_length: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the longest repeated window length found for each ``doc_id``, as a guide to choosing a window.

    Each document shares a passage of ``repeat_words`` words with another document, but none twice as long. Documents
    that share no passage of ``first_length`` words are omitted.
    """
    levels = (
        _Level(length, length, exact=True) for length in _doubling_lengths(first_length)
    )
    level_matches = [
        spans.select("doc_id", F.lit(level.length).alias("length"))
        for level, spans in _iter_level_spans(docs, levels, shard_bytes)
    ]
    return (
        reduce(DataFrame.union, level_matches)
        .groupBy("doc_id")
        .agg(F.max("length").alias("repeat_words"))
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``.

    Adds ``n_words`` (before removal) and ``n_removed``. Words are compared without normalization, and windows are
    matched on the original input. Retained words keep their whitespace; a text with no repeated spans, such as a
    null or short one, is unchanged. Rows with the same id are never deduplicated against each other, and a null id
    sorts last.
    """
    result_col = unique_column_name(docs, "cut")
    output_columns = {
        name: F.col(result_col)[name] for name in ("text", "n_words", "n_removed")
    }
    return (
        _with_spans_removed(
            docs,
            find_repeated_spans(docs, window, first_length, shard_bytes),
            result_col,
        )
        .withColumns(output_columns)
        .drop(result_col)
    )


def drop_repeats(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Deduplicate like :func:`remove_repeats`, but omit the counts and drop documents whose words are all removed."""
    result_col = unique_column_name(docs, "cut")
    deduplicated = _with_spans_removed(
        docs, find_repeated_spans(docs, window, first_length, shard_bytes), result_col
    )
    # Filter with explode: predicate pushdown would evaluate the UDF twice, but Spark does not push down generators.
    retained = F.filter(
        F.array(result_col),
        lambda result: (result["n_removed"] == 0) | (result["text"] != ""),
    )
    return deduplicated.withColumn("text", F.explode(retained["text"])).drop(result_col)


def _with_spans_removed(docs: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    join_key = unique_column_name(docs, "document")
    spans_by_doc = spans.groupBy(F.struct("doc_id", "text_hash").alias(join_key)).agg(
        F.collect_set(F.array("first_word", "n_words")).alias(name)
    )
    joined = (
        docs.withColumn(join_key, document_key())
        .join(spans_by_doc, join_key, "left")
        .drop(join_key)
    )
    return joined.withColumn(
        name,
        F.arrow_udf(_remove_spans, "text string, n_words long, n_removed long")(
            "text", name
        ),
    )


def _doubling_lengths(first_length: int) -> Iterator[int]:
    if first_length < 1:
        raise ValueError("a window has at least one word")
    return (first_length << level for level in count())


def _iter_level_spans(
    docs: DataFrame, levels: Iterable[_Level], shard_bytes: int
) -> Iterator[tuple[_Level, DataFrame]]:
    """Yield each level with its materialized spans, stopping after the first level that has none."""
    spans = docs.select(document_key().alias("key"), "text").select(
        "key.*", F.lit(0).alias("first_word"), "text"
    )
    total_bytes = total_text_bytes(docs)
    for level in levels:
        num_shards = max(
            math.ceil(total_bytes / shard_bytes),
            4 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        materialized = WorkingTable(
            _narrow(spans, level, num_shards),
            "repeats",
            size=F.sum(F.octet_length("text")),
        )
        spans = materialized.rows
        total_bytes = materialized.measured["size"]
        yield level, spans
        if not materialized.count:
            return


def _narrow(stretches: DataFrame, level: _Level, shards: int) -> DataFrame:
    def build_requests(shard: pa.Table) -> pa.Table:
        return _ShardWindows(shard, level).questions(shards)

    def resolve_requests(requests: pa.Table) -> pa.Table:
        return _find_cross_shard_repeats(requests, level)

    def extract_repeated_spans(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return _ShardWindows(shard, level).repeated_stretches(responses)

    shard_id = F.pmod(
        F.xxhash64("doc_id", "text_hash", "first_word"), F.lit(shards)
    ).cast("int")
    sharded = stretches.withColumn("shard", shard_id)
    requests = sharded.groupBy("shard").applyInArrow(build_requests, _QUESTIONS)
    responses = requests.groupBy("bucket").applyInArrow(resolve_requests, _ANSWERS)
    return (
        sharded.groupBy("shard")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(extract_repeated_spans, _STRETCHES)
    )


class _WindowGroups:
    """Windows grouped by hash.

    ``examples`` holds one window index per group, in ascending key order; ``groups`` maps each window to its group.
    """

    def __init__(self, keys: np.ndarray, checks: np.ndarray | None):
        self._order = np.argsort(keys) if checks is None else np.lexsort([checks, keys])
        is_group_start = np.ones(len(keys), bool)
        is_group_start[1:] = np.diff(keys[self._order]) != 0
        if checks is not None:
            is_group_start[1:] |= np.diff(checks[self._order]) != 0
        self._firsts = np.flatnonzero(is_group_start)
        self.examples = self._order[self._firsts]
        self.groups = np.empty(len(keys), np.int32)
        self.groups[self._order] = np.cumsum(is_group_start, dtype=np.int32) - 1

    def smallest(self, ids: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(ids[self._order], self._firsts)

    def repeated(self, ids: np.ndarray, spares_first: bool) -> np.ndarray:
        """Return a mask of windows that also occur under another id, which must be smaller if ``spares_first``."""
        is_duplicate = ids > self.smallest(ids)[self.groups]
        if spares_first:
            return is_duplicate
        return (
            np.bincount(self.groups[is_duplicate], minlength=len(self._firsts)) > 0
        )[self.groups]


class _ShardWindows:
    """The hashed windows of a shard. Its lookup requests are independent of row order, so tasks are safe to retry."""

    def __init__(self, shard: pa.Table, level: _Level):
        self._shard, self._level = shard, level
        self._words = Words(shard["text"])
        self._starts = self._words.window_starts(level.length)
        self._ids = (
            shard["doc_id"]
            .fill_null(_LAST_ID)
            .to_numpy()[self._words.owners[self._starts]]
        )
        self._keys = self._hashes(seed=0)
        self._checks = self._hashes(seed=1) if level.exact else None
        self._equal = _WindowGroups(self._keys, self._checks)

    def _hashes(self, seed: int) -> np.ndarray:
        return window_hashes(self._words.hashes(seed), self._level.length)[self._starts]

    def questions(self, num_buckets: int) -> pa.Table:
        keys = self._keys[self._equal.examples]
        buckets, bucket_starts = np.unique(
            ((keys >> 32) * num_buckets >> 32).astype(np.int32), return_index=True
        )

        def pack_by_bucket(values: np.ndarray) -> pa.Array:
            return pa.array(
                [
                    values[start:end].tobytes()
                    for start, end in pairwise([*bucket_starts, len(keys)])
                ],
                pa.binary(),
            )

        nulls = pa.nulls(len(buckets), pa.binary())
        return pa.table(
            {
                "bucket": buckets,
                "asker": pa.repeat(self._shard["shard"][0], len(buckets)),
                "keys": pack_by_bucket(keys.astype(np.uint32)),
                "checks": (
                    pack_by_bucket(self._checks[self._equal.examples])
                    if self._level.exact
                    else nulls
                ),
                "first_ids": (
                    pack_by_bucket(self._equal.smallest(self._ids))
                    if self._level.exact
                    else nulls
                ),
            }
        )

    def repeated_stretches(self, responses: pa.Table) -> pa.Table:
        words, level = self._words, self._level
        is_cross_shard_repeat = _unpack_array(
            responses.sort_by("bucket")["repeated"], bool
        )
        starts = self._starts[
            is_cross_shard_repeat[self._equal.groups]
            | self._equal.repeated(self._ids, level.spares_first)
        ]
        # Offset by the text index so that a run of consecutive windows never crosses a text boundary.
        offset_starts = starts + words.owners[starts]
        span_starts = starts[np.diff(offset_starts, prepend=-2) != 1]
        span_ends = starts[np.diff(offset_starts, append=-2) != 1] + level.length
        span_starts, span_ends = (
            span_starts[span_ends - span_starts >= level.min_words],
            span_ends[span_ends - span_starts >= level.min_words],
        )
        row_indices = words.owners[span_starts]
        is_last_level = level.spares_first
        texts = (
            [None] * len(span_starts)
            if is_last_level
            else words.strings(words.starts[span_starts], words.ends[span_ends - 1])
        )
        return pa.table(
            {
                "doc_id": self._shard["doc_id"].take(row_indices),
                "text_hash": self._shard["text_hash"].take(row_indices),
                "first_word": self._shard["first_word"].to_numpy()[row_indices]
                + span_starts
                - words.firsts[row_indices],
                "n_words": span_ends - span_starts,
                "text": pa.array(texts, pa.string()),
            }
        )


def _unpack_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _find_cross_shard_repeats(requests: pa.Table, level: _Level) -> pa.Table:
    """For each requesting shard, flag its windows in this bucket that are repeated in another shard."""
    sizes = np.array([len(keys) // 4 for keys in requests["keys"].to_pylist()])
    if level.exact:
        checks = _unpack_array(requests["checks"], np.uint64)
        ids = _unpack_array(requests["first_ids"], np.int64)
    else:
        checks = None
        ids = np.repeat(requests["asker"].to_numpy(), sizes)
    is_repeated = _WindowGroups(
        _unpack_array(requests["keys"], np.uint32), checks
    ).repeated(ids, level.spares_first)
    flags = [part.tobytes() for part in np.split(is_repeated, np.cumsum(sizes)[:-1])]
    return requests.select(["asker", "bucket"]).append_column(
        "repeated", pa.array(flags, pa.binary())
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for chunk in chunk_texts(texts):
        words = Words(chunk)
        cleaned_texts = []
        removed_counts = np.zeros(len(words), np.int64)
        for row, text_spans in enumerate(spans[: len(chunk)].to_pylist()):
            if text_spans is None:
                cleaned_texts.append(words.items[row] if chunk[row].is_valid else None)
                continue
            word_slice = slice(words.firsts[row], words.firsts[row + 1])
            keep_mask = np.ones(words.counts[row], bool)
            for start, length in text_spans:
                keep_mask[start : start + length] = False
            # Each word is kept or removed together with its leading whitespace.
            sizes = np.diff(words.ends[word_slice], prepend=words.bounds[row])
            cleaned = words.data[words.bounds[row] : words.ends[word_slice][-1]][
                np.repeat(keep_mask, sizes)
            ].tobytes()
            cleaned_texts.append(cleaned if keep_mask[0] else cleaned.lstrip())
            removed_counts[row] = np.count_nonzero(~keep_mask)
        columns = [
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            words.counts,
            removed_counts,
        ]
        results.append(
            pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
        )
        spans = spans[len(chunk) :]
    return pa.concat_arrays(results)
