"""Hashed term frequency features for words and word forms (case and punctuation)."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewright.llm.words import encode_utf8, hash_values, split_words

WORD_FEATURES = 1792
FORM_FEATURES = 254
# Two extra features count consecutive duplicate words and repeated bigrams.
FEATURES = WORD_FEATURES + FORM_FEATURES + 2

_NON_PUNCTUATION_BYTES = bytes(
    code for code in range(256) if chr(code) not in string.punctuation
)


def _term_features(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two feature indices per term: its trimmed, lowercased word and its form (case and punctuation)."""
    trimmed = pc.ascii_trim(terms, string.punctuation)
    word_features = hash_values(encode_utf8(pc.utf8_lower(trimmed))) % WORD_FEATURES
    form_hashes = hash_values(
        term.translate(None, _NON_PUNCTUATION_BYTES) for term in encode_utf8(terms)
    )
    for bit, predicate in enumerate(
        (pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_alpha)
    ):
        form_hashes += (
            predicate(trimmed).to_numpy(zero_copy_only=False).astype(np.uint64) << bit
        )
    return word_features.astype(np.int64), WORD_FEATURES + (
        form_hashes % FORM_FEATURES
    ).astype(np.int64)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text, holding the square root of each feature's frequency relative to the word count."""
    words = split_words(texts)
    row_offsets = words.owners.astype(np.int64) * FEATURES
    flat_indices = np.concatenate(
        [row_offsets + features[words.ids] for features in _term_features(words.terms)]
    )
    counts = (
        np.bincount(flat_indices, minlength=len(texts) * FEATURES)
        .reshape(-1, FEATURES)
        .astype(np.float32)
    )

    bigram_starts = np.flatnonzero(np.diff(words.owners) == 0)
    first = words.ids[bigram_starts]
    second = words.ids[bigram_starts + 1]
    text_idx = words.owners[bigram_starts].astype(np.int64)
    counts[:, -2] = np.bincount(text_idx[first == second], minlength=len(texts))
    vocab_size = max(len(words.terms), 1)
    bigram_keys = np.sort((text_idx * vocab_size + first) * vocab_size + second)
    counts[:, -1] = np.bincount(
        bigram_keys[1:][np.diff(bigram_keys) == 0] // vocab_size**2,
        minlength=len(texts),
    )
    counts /= np.maximum(words.lengths, 1)[:, None]
    return np.sqrt(counts, out=counts)
