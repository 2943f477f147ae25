"""Vectorized word splitting and hashing with NumPy, so that operators avoid creating a Python object per word."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a chunk's arrays fit in the CPU cache. Only a single longer text produces a larger chunk.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Ranges = tuple[np.ndarray, np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the ranges ``0 .. count - 1`` for each count, concatenated."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def find_true_runs(mask: np.ndarray) -> Ranges:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def between_spaces(data: np.ndarray) -> Ranges:
    return find_true_runs(~is_space(data))


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES`` without splitting a text. Always yields at least one."""
    ends = np.cumsum(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes by combining two windows of at least half that length."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] * HASH_MULTIPLIER + hashes[step:])
        current_length += step
    return hashes


class Texts:
    """Texts packed into one UTF-8 ``buffer``. Text ``i`` starts at ``bounds[i]`` and is followed by a line feed."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.items: list[bytes] = (
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        self.bounds = np.cumsum([0, *[len(text) + 1 for text in self.items]])
        # Pad the buffer so that an 8-byte read from any position stays in bounds.
        self.buffer = b"\n".join([*self.items, b"\n" * 8])
        self.data = np.frombuffer(self.buffer, np.uint8)

    def __len__(self) -> int:
        return len(self.items)

    def hash_ranges(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each buffer range, computed over all of its bytes."""
        blocks = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        salt = mix64(np.array([seed + 1], np.uint64) * HASH_MULTIPLIER)
        sizes = ends - starts
        hashes = (
            mix64((blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) ^ salt)
            + sizes.view(np.uint64) * HASH_MULTIPLIER
        )
        long_ranges = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_ranges] - 1) // 8
        range_indices = np.repeat(long_ranges, tail_counts)
        offsets = 8 * (indices_within_groups(tail_counts) + 1)
        tail_blocks = (
            blocks[starts[range_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[range_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            range_indices,
            mix64(tail_blocks ^ mix64(offsets.view(np.uint64) + salt)),
        )
        return mix64(hashes)

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        return [
            self.buffer[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]


class Words(Texts):
    """The words of all texts, flattened into one sequence.

    Word ``w`` is ``buffer[starts[w]:ends[w]]`` and belongs to text ``owners[w]``. Text ``i`` has ``counts[i]`` words,
    starting at word index ``firsts[i]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        find_words: Callable[[np.ndarray], Ranges] = between_spaces,
    ):
        super().__init__(texts)
        self.starts, self.ends = find_words(self.data)
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(self), dtype=np.int32), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return self.hash_ranges(self.starts, self.ends, seed)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each window of ``length`` words that lies within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an array of word indices."""
        return np.bincount(self.owners[selection], minlength=len(self))
