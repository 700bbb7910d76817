"""Split Arrow string arrays into words."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# All non-alphanumeric ASCII characters.
ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


def hash_values(values: Iterable[str | bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value, deterministic across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def encode_utf8(strings: pa.Array) -> np.ndarray:
    """Encode strings as UTF-8 ``bytes`` objects, treating nulls as empty."""
    return strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words: word ``i`` is ``terms[ids[i]]`` and belongs to text ``owners[i]``."""

    terms: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), word_lists.value_lengths().to_numpy()
    )
    text_indices = text_indices[is_non_empty.to_numpy(zero_copy_only=False)]
    encoded = words.filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )
