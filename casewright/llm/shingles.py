"""Word shingles and MinHash signatures for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewright.llm.tasks import lengths_to_offsets, ranges
from casewright.llm.words import encode_utf8, hash_values, split_words

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingles:
    """The 64-bit shingle hashes of a batch of texts, in text order and including duplicates."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        return self.values[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def distinct(self, text_idx: int) -> np.ndarray:
        """Return the sorted, distinct shingles of a text, which must have at least one."""
        sorted_hashes = np.sort(self.of(text_idx))
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def filled(self) -> np.ndarray:
        """Return the indices of the texts that have at least one shingle."""
        return np.flatnonzero(np.diff(self.offsets))

    def signatures(self, num_perm: int, seed: int) -> np.ndarray:
        """Return a MinHash signature per text with shingles: 16 bits for each of ``num_perm`` random permutations."""
        keys = (self.values >> np.uint64(32)).astype(np.uint32)
        starts = self.offsets[self.filled()]
        permuted = np.empty_like(keys)
        min_hashes = np.empty((num_perm, len(starts)), np.uint32)
        for row, multiplier in zip(
            min_hashes,
            np.random.RandomState(seed).randint(0, 2**32, num_perm, np.uint32) | 1,
        ):
            np.minimum.reduceat(
                np.multiply(keys, multiplier, out=permuted), starts, out=row
            )
        return min_hashes.T.astype(">u2", order="C")


def shingle(texts: pa.Array, width: int) -> Shingles:
    """Hash every n-gram of ``width`` lowercased, whitespace-separated words. A shorter text is a single shingle."""
    words = split_words(texts)
    padded = np.zeros(len(words.ids) + (len(texts) + 1) * width, np.uint64)
    starts = lengths_to_offsets(words.lengths + width)[:-1]
    padded[ranges(starts, words.lengths)] = hash_values(
        encode_utf8(pc.utf8_lower(words.terms))
    )[words.ids]
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        rolling_hashes *= _HASH_MULTIPLIER
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return Shingles(rolling_hashes[ranges(starts, counts)], lengths_to_offsets(counts))
