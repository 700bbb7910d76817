"""Phrase search over one segment of a positional inverted index.

A segment covers a range of whole documents, with word positions numbered consecutively across them. Each term has a
sorted posting list of its positions. Phrases are matched by intersecting these lists, rarest term first, with each
list shifted by its term's offset in the phrase. The search is vectorised across all phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewright.llm.tasks import slice_by_size, lengths_to_offsets, ranges
from casewright.llm.words import (
    ASCII_SEPARATORS,
    TokenizedTexts,
    encode_utf8,
    split_words,
)

_FOLDING = bytes.maketrans(ASCII_SEPARATORS, b" " * len(ASCII_SEPARATORS)).lower()
# Phrases are searched in batches of about this many candidate positions, to bound task memory.
_CANDIDATE_BATCH_SIZE = 2**19


def tokenise_for_index(texts: pa.Array) -> TokenizedTexts:
    """Split texts into tokens of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return split_words(
        pa.array(
            [text.translate(_FOLDING) for text in encode_utf8(texts)], pa.binary()
        ).view(pa.string())
    )


@dataclass(frozen=True)
class Phrases:
    """The distinct word n-grams of each item. Row ``i`` of ``words`` holds indices into ``terms``, padded with -1."""

    terms: pa.Array
    words: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def from_items(
        cls, item_ids: pa.Array, texts: pa.Array, window_size: int
    ) -> Phrases:
        """Extract every n-gram of ``window_size`` words. A shorter, non-empty text becomes a single phrase."""
        words = tokenise_for_index(texts)
        phrase_counts = np.maximum(words.lengths - window_size + 1, words.lengths > 0)
        items = np.repeat(np.arange(len(texts)), phrase_counts)
        offsets = lengths_to_offsets(words.lengths)
        positions = ranges(offsets[:-1], phrase_counts)[:, None] + np.arange(
            window_size
        )
        ngrams = np.where(
            positions < offsets[items + 1, None],
            words.ids.take(positions, mode="clip"),
            -1,
        )
        distinct = np.unique(np.column_stack([items, ngrams]).astype(np.int32), axis=0)
        return cls(words.terms, distinct[:, 1:], distinct[:, 0], item_ids)

    def write(self, stream: pa.NativeFile) -> None:
        """Serialise the phrases as a single Arrow row with one list column per field."""
        words = pa.FixedSizeListArray.from_arrays(
            self.words.ravel(), self.words.shape[1]
        )
        fields = {
            "terms": self.terms,
            "words": words,
            "items": pa.array(self.items),
            "item_ids": self.item_ids,
        }
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in fields.items()
            }
        )
        with pa.ipc.new_stream(stream, row.schema) as writer:
            writer.write(row)

    @classmethod
    def read(cls, stream: pa.NativeFile) -> Phrases:
        """Deserialise phrases stored by ``write``."""
        row = pa.ipc.open_stream(stream).read_next_batch()
        terms, words, items, item_ids = (column.flatten() for column in row.columns)
        return cls(
            terms,
            words.flatten().to_numpy().reshape(-1, words.type.list_size),
            items.to_numpy(),
            item_ids,
        )


@dataclass(frozen=True)
class Segment:
    """An index segment. ``positions`` concatenates the posting lists of ``terms``; ``counts`` holds their lengths."""

    terms: pa.Array
    counts: np.ndarray
    positions: np.ndarray
    document_lengths: np.ndarray

    @classmethod
    def from_texts(cls, texts: pa.Array) -> Segment:
        words = tokenise_for_index(texts)
        postings = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
        return cls(
            words.terms,
            np.bincount(words.ids),
            postings.astype(np.int32),
            words.lengths,
        )

    def matches(self, phrases: Phrases, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of phrase matches, allowing at most ``slop`` intervening words per match.

        Each row holds the document index, the item index, and the start and end positions within the document.
        """
        if not len(self.terms):
            return
        local_ids = pc.index_in(phrases.terms, self.terms).fill_null(-1).to_numpy()
        candidates = np.flatnonzero(
            ((local_ids[phrases.words] >= 0) | (phrases.words < 0)).all(axis=1)
        )
        terms = local_ids[phrases.words[candidates]].astype(np.int64)
        lengths = (phrases.words[candidates] >= 0).sum(axis=1)
        list_sizes = np.where(
            phrases.words[candidates] >= 0, self.counts[terms], len(self.positions) + 1
        )
        rarest_first = np.argsort(list_sizes, axis=1, kind="stable")
        posting_lists = _PostingLists(self)
        offsets = lengths_to_offsets(self.document_lengths)
        for batch in slice_by_size(
            list_sizes.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, start = posting_lists.intersect(
                terms[batch], lengths[batch], rarest_first[batch], slop
            )
            end = posting_lists.ordered_ends(
                terms[batch], lengths[batch], phrase_idx, start
            )
            doc_idx = np.searchsorted(offsets, start, side="right") - 1
            is_match = (end - start <= lengths[batch][phrase_idx] + slop) & (
                end <= offsets[doc_idx + 1]
            )
            items = phrases.items[candidates[batch][phrase_idx]]
            yield np.column_stack(
                [doc_idx, items, start - offsets[doc_idx], end - offsets[doc_idx]]
            )[is_match]


class _PostingLists:
    """A segment's posting lists as one sorted array of (term, position) keys, for binary search."""

    _NOWHERE = 2**31

    def __init__(self, segment: Segment):
        self._segment = segment
        self._list_starts = lengths_to_offsets(segment.counts)
        terms = np.repeat(
            np.arange(len(segment.counts), dtype=np.int64), segment.counts
        )
        self._keys = np.append(terms << 32 | segment.positions, np.iinfo(np.int64).max)

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or ``_NOWHERE`` if there is none."""
        next_keys = self._keys[np.searchsorted(self._keys, terms << 32 | positions)]
        return np.minimum(next_keys - (terms << 32), self._NOWHERE)

    def intersect(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        rarest_first: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase indices and starts where every term occurs at its offset or up to ``slop`` words later."""
        rarest_terms = terms[np.arange(len(terms)), rarest_first[:, 0]]
        sizes = self._segment.counts[rarest_terms]
        phrase_idx = np.repeat(np.arange(len(terms)), sizes)
        start = (
            self._segment.positions[ranges(self._list_starts[rarest_terms], sizes)]
            - rarest_first[phrase_idx, 0]
        )
        starts = start[:, None] - np.arange(slop + 1)
        phrase_idx, start = np.divmod(
            np.unique(((phrase_idx[:, None] << 32) + starts)[starts >= 0]), 2**32
        )
        for rank in range(1, terms.shape[1]):
            offset = rarest_first[phrase_idx, np.minimum(rank, lengths[phrase_idx] - 1)]
            has_term = (
                self._next(terms[phrase_idx, offset], start + offset)
                <= start + offset + slop
            )
            phrase_idx = phrase_idx[has_term]
            start = start[has_term]
        return phrase_idx, start

    def ordered_ends(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        phrase_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Return the end of the shortest span that starts with a phrase's first term and contains the rest in order."""
        end = np.where(
            self._next(terms[phrase_idx, 0], start) == start, start + 1, self._NOWHERE
        )
        for offset in range(1, terms.shape[1]):
            has_more_terms = lengths[phrase_idx] > offset
            end[has_more_terms] = (
                self._next(
                    terms[phrase_idx[has_more_terms], offset], end[has_more_terms]
                )
                + 1
            )
        return end
