"""Exact token counts from a map-side, two-tier lookup of pre-token lengths.

A supported tokenizer never merges across the end of a word, so a text's count is the sum over its pre-tokens: each
word with its leading whitespace. The lengths of frequent pre-tokens are broadcast in a compact hash table. Misses
fall back to the Python worker's local cache, and only cache misses are encoded. No shuffle is needed.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from requited.llm.frames import map_text_chunks, total_text_bytes
from requited.llm.words import Ranges, Texts, is_space

# Tables are direct-mapped by a pre-token's 64-bit hash modulo the table size; a collision evicts the older entry.
_SLOT_DTYPE = np.dtype([("key", np.uint64), ("length", np.int32)])

# Covers every kind of word boundary, to check that a tokenizer splits at the pre-token boundaries.
_PROBE_TEXT = (
    "One word,  two words.\n\nIt's 3.14\t(or so) \n  indented:\r\nnaïve 語 ends \n"
)


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    table_slots: int = 1 << 18,
    cache_slots: int = (1 << 21) - 9,
    sample_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_tokens``: each full text's token count under a ``tokenizers`` JSON file, without added special tokens.

    A relative ``tokenizer_file`` is resolved against ``$TOKENIZER_DIR``; executors do not need the file. Raises
    ``ValueError`` if the tokenizer merges across words. Null and empty texts have a count of 0.

    The broadcast table and each worker's cache use 12 bytes per slot, regardless of corpus size. The table is built
    from a random sample of about ``sample_bytes``, which affects only lookup speed, never the counts.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    tokenizer = _load(tokenizer_json)
    probe = Texts(pa.array([_PROBE_TEXT]))
    piecewise_tokens = [
        token
        for pre_token in probe.strings(*_pre_tokenize(probe))
        for token in _encode(tokenizer, pre_token)
    ]
    if piecewise_tokens != _encode(tokenizer, _PROBE_TEXT):
        raise ValueError(
            f"{tokenizer_file} does not end a token at the end of every word"
        )
    fraction = min(1.0, sample_bytes / max(1, total_text_bytes(docs)))
    sample = Texts(docs.select("text").sample(fraction, seed=0).toArrow()["text"])
    length_table = _build_length_table(sample, tokenizer, table_slots)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json, "frequent": length_table}
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        # A worker reuses its copy of a broadcast value across tasks, so the state added here persists too.
        state = broadcast_state.value
        if "cache" not in state:
            state.update(
                tokenizer=_load(state["definition"]),
                cache=np.zeros(cache_slots, _SLOT_DTYPE),
            )
        return pa.array(
            _count_tokens(
                Texts(texts), state["frequent"], state["cache"], state["tokenizer"]
            )
        )

    return docs.withColumn("n_tokens", map_text_chunks(count_tokens, "long"))


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _pre_tokenize(texts: Texts) -> Ranges:
    """Split each text before whitespace, unless the preceding character may also be whitespace."""
    data = texts.data
    spaces = np.flatnonzero(is_space(data))
    # Non-ASCII whitespace is encoded as C2 xx, or as three bytes starting with E1, E2 or E3.
    follows_word = (
        (data[spaces - 1] > 0x20)
        & (data[spaces - 2] != 0xC2)
        & (data[spaces - 3] - 0xE1 > 2)
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[spaces[follows_word]] = is_boundary[texts.bounds] = is_boundary[
        texts.bounds[1:] - 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    separators = np.searchsorted(boundaries, texts.bounds[1:] - 1)
    return np.delete(boundaries[:-1], separators), np.delete(boundaries[1:], separators)


def _slots(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (keys % len(table)).view(np.int64)


def _lookup_lengths(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the stored length for each key, or -1 if the key is not in the table."""
    entries = table.take(_slots(table, keys))
    return np.where(entries["key"] == keys, entries["length"], -1)


def _encode_and_cache(
    table: np.ndarray, keys: np.ndarray, pre_tokens: list[str], tokenizer: Tokenizer
) -> np.ndarray:
    entries = np.zeros(len(keys), _SLOT_DTYPE)
    entries["key"], entries["length"] = keys, [
        len(_encode(tokenizer, pre_token)) for pre_token in pre_tokens
    ]
    table[_slots(table, keys)] = entries
    return entries["length"]


def _build_length_table(
    sample: Texts, tokenizer: Tokenizer, num_slots: int
) -> np.ndarray:
    """Build a length lookup table of the sample's repeated pre-tokens, keeping the most frequent one per slot."""
    table = np.zeros(num_slots, _SLOT_DTYPE)
    starts, ends = _pre_tokenize(sample)
    keys, first_indices, counts = np.unique(
        sample.hash_ranges(starts, ends), return_index=True, return_counts=True
    )
    by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts > 1)]
    selected = by_frequency[
        np.unique(_slots(table, keys[by_frequency]), return_index=True)[1]
    ]
    _encode_and_cache(
        table,
        keys[selected],
        sample.strings(starts[first_indices[selected]], ends[first_indices[selected]]),
        tokenizer,
    )
    return table


def _count_tokens(
    texts: Texts, length_table: np.ndarray, cache: np.ndarray, tokenizer: Tokenizer
) -> np.ndarray:
    starts, ends = _pre_tokenize(texts)
    keys = texts.hash_ranges(starts, ends)
    lengths = _lookup_lengths(length_table, keys)
    table_misses = np.flatnonzero(lengths < 0)
    lengths[table_misses] = _lookup_lengths(cache, keys[table_misses])
    cache_misses = table_misses[lengths[table_misses] < 0]
    new_keys, first_indices, inverse = np.unique(
        keys[cache_misses], return_index=True, return_inverse=True
    )
    new_pre_tokens = texts.strings(
        starts[cache_misses[first_indices]], ends[cache_misses[first_indices]]
    )
    lengths[cache_misses] = _encode_and_cache(
        cache, new_keys, new_pre_tokens, tokenizer
    )[inverse]
    prefix_sums = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return np.diff(prefix_sums[np.searchsorted(starts, texts.bounds)])
