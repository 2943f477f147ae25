"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

A test item matches with up to ``k`` word insertions, deletions or substitutions. If it is split into ``k + 1``
segments, at least one must match exactly. Documents are scanned for exact segment matches, and only the window around
each hit is verified with Myers' bit-parallel edit distance. There are no false negatives within the edit budget,
and the corpus is never shuffled.

Matching ignores case and punctuation. Each Chinese or Japanese character is treated as a word.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.llm.frames import map_text_chunks, total_text_bytes, unique_column_name
from requited.llm.words import (
    Ranges,
    Words,
    chunk_texts,
    indices_within_groups,
    window_hashes,
)
from requited.sources.scratch import materialize

_LEAKS_SCHEMA = (
    "array<struct<distance: int, item_id: bigint, item_words: int, end_word: bigint>>"
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "distance": pa.int32(),
            "item_id": pa.int64(),
            "item_words": pa.int32(),
            "end_word": pa.int64(),
        }
    )
)


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    index_bytes: int = 16 << 20,
    name: str = "leaks",
) -> DataFrame:
    """Add a column listing the test items (``item_id``, ``text``) found in each document, sorted by edit distance.

    An item of ``n`` words allows ``floor(n * error_rate)`` edits, so very short items must match exactly. Each entry
    has ``distance``, ``item_id``, ``item_words`` and ``end_word``, the end offset of the first best match. Items and
    documents without words never match. Items are deduplicated, and ids may be null.

    The benchmark is sized and broadcast in shards of about ``index_bytes`` of text, with one corpus scan per shard.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    num_shards = max(1, math.ceil(total_text_bytes(items) / index_bytes))

    def build_leaks_column(shard: int) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(shard_items, error_rate)
        )

        def find_leaks(texts: pa.Array) -> pa.Array:
            return pa.array(_find_leaks(index.value, texts), _LEAKS_ARROW_TYPE)

        return map_text_chunks(find_leaks, _LEAKS_SCHEMA)

    annotated = docs.withColumn(name, build_leaks_column(0))
    for shard in range(1, num_shards):
        annotated = materialize(annotated, "leaks").withColumn(
            name, F.concat(name, build_leaks_column(shard))
        )
    return annotated.withColumn(name, F.sort_array(name))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop documents that contain a test item, as detected by :func:`with_leaks`."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        with_leaks(docs, benchmark, error_rate, name=leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def closest_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and its earliest end offset.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & full_mask
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & full_mask
        best = min(best, (distance, end))
    return best


def _alphanumeric_ranges(data: np.ndarray) -> Ranges:
    """Return the byte ranges of the words in lowercased UTF-8 data."""
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    first_byte = data[lead_offsets]
    second_byte = data[lead_offsets + 1]
    # Latin-1 symbols (U+0080 to U+00BF), general punctuation (U+2000 to U+203F) and CJK punctuation (U+3000 to U+303F).
    is_symbol = first_byte == 0xC2
    is_punctuation = ((first_byte == 0xE2) | (first_byte == 0xE3)) & (
        second_byte == 0x80
    )
    is_word_byte[lead_offsets[is_symbol, None] + np.arange(2)] = False
    is_word_byte[lead_offsets[is_punctuation, None] + np.arange(3)] = False
    # Kana and ideographs, U+3040 to U+9FFF.
    cjk_offsets = lead_offsets[
        (first_byte >= 0xE3) & (first_byte <= 0xE9) & ~is_punctuation
    ]
    is_boundary = np.diff(is_word_byte, prepend=False)
    is_boundary[cjk_offsets] = is_boundary[cjk_offsets + 3] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(is_word_byte[boundaries])
    return boundaries[start_indices], boundaries[start_indices + 1]


def _normalized_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), _alphanumeric_ranges)


def _build_benchmark_index(items: pa.Table, error_rate: float) -> SimpleNamespace:
    """Build an index of word hashes and hash-sorted segments, with a prefilter that rejects most non-matching hashes."""
    hashed_chunks = [
        (words.hashes(), words.counts)
        for words in map(_normalized_words, chunk_texts(items["text"]))
    ]
    hashes, sizes = map(np.concatenate, zip(*hashed_chunks))
    item_starts = np.cumsum(sizes) - sizes
    max_edits = (sizes * error_rate + 1e-9).astype(np.int64)
    segment_counts = np.minimum(max_edits + 1, sizes)
    item_indices = np.repeat(np.arange(len(sizes)), segment_counts)
    segment_indices = indices_within_groups(segment_counts)
    offsets = sizes[item_indices] * segment_indices // segment_counts[item_indices]
    lengths = (
        sizes[item_indices] * (segment_indices + 1) // segment_counts[item_indices]
        - offsets
    )
    keys = np.zeros(len(item_indices), np.uint64)
    for length in np.unique(lengths):
        keys[lengths == length] = window_hashes(hashes, length)[
            (item_starts[item_indices] + offsets)[lengths == length]
        ]
    prefilter_bits = max(18, len(keys).bit_length() + 3)
    prefilter = np.zeros(1 << prefilter_bits, bool)
    prefilter[keys >> (64 - prefilter_bits)] = True
    order = np.argsort(keys)
    return SimpleNamespace(
        items=SimpleNamespace(
            ids=items["item_id"].to_pylist(),
            firsts=item_starts,
            sizes=sizes,
            budgets=max_edits,
        ),
        pieces=SimpleNamespace(
            keys=keys[order], items=item_indices[order], offsets=offsets[order]
        ),
        words=hashes,
        lengths=np.unique(lengths).tolist(),
        sieve=prefilter,
        sieve_shift=64 - prefilter_bits,
    )


def _find_leaks(index: SimpleNamespace, texts: pa.Array) -> list[list[tuple]]:
    words = _normalized_words(texts)
    hashes = words.hashes()
    hits: list[dict[range, list[int]]] = [defaultdict(list) for _ in range(len(words))]
    for length in index.lengths:
        keys = window_hashes(hashes, length)
        candidates = np.flatnonzero(
            index.sieve[(keys >> index.sieve_shift).view(np.int64)]
        )
        low, high = (
            np.searchsorted(index.pieces.keys, keys[candidates], side)
            for side in ("left", "right")
        )
        matches = np.stack(
            [
                words.owners[candidates],
                candidates - words.firsts[words.owners[candidates]],
                low,
                high,
            ],
            axis=1,
        )[low < high]
        for doc_idx, position, first_segment, end_segment in matches.tolist():
            hits[doc_idx][range(first_segment, end_segment)].append(position)
    return [
        (
            list(
                _verify_candidates(
                    index,
                    hashes[words.firsts[doc_idx] : words.firsts[doc_idx + 1]],
                    doc_hits,
                )
            )
            if doc_hits
            else []
        )
        for doc_idx, doc_hits in enumerate(hits)
    ]


def _verify_candidates(
    index: SimpleNamespace, word_hashes: np.ndarray, hits: dict[range, list[int]]
) -> Iterator[tuple]:
    """Yield one document's verified leaks. ``hits`` maps each range of identical segments to its match positions."""
    hits_by_item = defaultdict(list)
    for segments, positions in hits.items():
        for segment in segments:
            hits_by_item[index.pieces.items[segment]].append(
                (int(index.pieces.offsets[segment]), positions)
            )
    for item, item_hits in hits_by_item.items():
        item_start, size, max_edits = (
            int(values[item])
            for values in (index.items.firsts, index.items.sizes, index.items.budgets)
        )
        pattern = index.words[item_start : item_start + size].tolist()
        starts = sorted(
            {
                position - offset
                for offset, positions in item_hits
                for position in positions
            }
        )
        matches = []
        for low, high in _merge_intervals(
            (max(0, start - max_edits), start + size + max_edits) for start in starts
        ):
            distance, end = closest_match(pattern, word_hashes[low:high].tolist())
            matches.append((distance, low + end))
        distance, end = min(matches)
        if distance <= max_edits:
            yield distance, index.items.ids[item], size, end


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping intervals, given in ascending order, so no word is verified twice against the same item."""
    merged: list[list[int]] = []
    for low, high in intervals:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
