"""Per-text character, line and repetition counts, shared by the quality filters."""

import numpy as np

from requited.llm.words import HASH_MULTIPLIER, Words, window_hashes

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_WHITESPACE = b" \t\n\v\f\r"
# Every code point has exactly one byte that is not a UTF-8 continuation byte.
_WORD_CHARACTERS = bytes(
    byte for byte in range(256) if byte not in _WHITESPACE and not 0x80 <= byte < 0xC0
)


class TextStats:
    """Statistics for a batch of texts. Methods return one value per text unless noted otherwise."""

    def __init__(self, words: Words):
        self.words = words
        self.hashes = words.hashes()
        counts = [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in words.items
        ]
        self._byte_counts = np.array(counts, np.int64).reshape(-1, 256)

    def count_of(self, characters: bytes) -> np.ndarray:
        return self._byte_counts[:, list(characters)].sum(axis=1)

    def word_chars(self) -> np.ndarray:
        """Count the code points in words."""
        return self.count_of(_WORD_CHARACTERS)

    def duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line."""
        non_blank_lines = (
            list(filter(bytes.strip, text.split(b"\n"))) for text in self.words.items
        )
        return np.array(
            [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
        )

    def repeated_words(self) -> np.ndarray:
        """Count the words in ``REPEAT_WINDOW``-word windows repeated within a text, including the first occurrence."""
        starts = self.words.window_starts(REPEAT_WINDOW)
        keys = (
            window_hashes(self.hashes, REPEAT_WINDOW)[starts]
            + self.words.owners[starts].astype(np.uint64) * HASH_MULTIPLIER
        )
        order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        repeated_starts = starts[
            order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        is_covered = np.zeros(len(self.hashes), bool)
        is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return self.words.count_per_text(is_covered)

    def echoes(self) -> np.ndarray:
        """Return a per-word mask of the words that equal the previous word in the same text."""
        equals_previous = np.zeros(len(self.hashes), bool)
        equals_previous[1:] = (np.diff(self.hashes) == 0) & (
            np.diff(self.words.owners) == 0
        )
        return equals_previous
