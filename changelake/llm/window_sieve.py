"""Bloom filter over the word n-grams of benchmark items, used to skip texts that contain none of them."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np

from changelake.llm.texts import ALPHANUMERIC, TextSpans, TextBuffer

# At four bytes per n-gram, this many probes give a false positive rate of about one in a million.
_NUM_PROBES = 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramBloomFilter:
    """Word n-gram Bloom filter. It has no false negatives, and its false positive rate rises as it fills."""

    def __init__(self, window: int, size_bytes: int) -> None:
        self.window = window
        self.cells = np.zeros(size_bytes, np.uint8)
        self.lengths: set[int] = set()

    @property
    def is_empty(self) -> bool:
        return not self.lengths

    def add(self, items: TextBuffer) -> None:
        """Add every n-gram of ``window`` words in ``items``. A shorter item is added as a single n-gram."""
        words = items.lower().runs(ALPHANUMERIC)
        ngram_lengths = np.minimum(words.per_text, self.window)
        self.lengths |= set(ngram_lengths[ngram_lengths > 0].tolist())
        for length, text_indices, hashes in _hash_word_ngrams(words, self.lengths):
            hashes = hashes[ngram_lengths[text_indices] == length]
            for _ in range(_NUM_PROBES):
                hashes = _mix_hashes(hashes)
                np.bitwise_or.at(self.cells, *self._places(hashes))

    def passes(self, texts: TextBuffer) -> np.ndarray:
        """Return a mask of the texts that may contain an added n-gram. Most n-grams are rejected within two probes."""
        is_candidate = np.zeros(len(texts), np.bool_)
        for _, text_indices, hashes in _hash_word_ngrams(
            texts.lower().runs(ALPHANUMERIC), self.lengths
        ):
            for _ in range(_NUM_PROBES):
                hashes = _mix_hashes(hashes)
                byte_indices, bit_masks = self._places(hashes)
                is_set = self.cells[byte_indices] & bit_masks > 0
                text_indices = text_indices[is_set]
                hashes = hashes[is_set]
            is_candidate[text_indices] = True
        return is_candidate

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 8) % len(self.cells), (1 << (hashes >> 61)).astype(np.uint8)


def _hash_word_ngrams(
    words: TextSpans, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, text indices, n-gram hashes) for each of ``lengths``, excluding n-grams that span texts."""
    word_hashes = words.hashed()
    hashes = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, min(max(lengths, default=0), len(words)) + 1):
        hashes = _mix_hashes(hashes[:-1]) + word_hashes[length - 1 :]
        if length in lengths:
            text_indices = words.owners[: len(hashes)]
            in_same_text = text_indices == words.owners[length - 1 :]
            yield length, text_indices[in_same_text], hashes[in_same_text]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
