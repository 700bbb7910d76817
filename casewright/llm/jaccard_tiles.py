"""Compute exact Jaccard similarities within a tile: a block of candidate texts against itself or another block."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

from casewright.llm.shingles import shingle
from casewright.llm.tasks import Batches, split_batches

# Maximum number of shared shingles per matrix multiplication.
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class TileLinks:
    """A tile's texts (``ids``, ``copies``) and its matching pairs, as indices into those arrays (``left``, ``right``)."""

    ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray

    def linked_documents(self) -> np.ndarray:
        """Count the documents each text matches in this tile, including every copy of a matched text."""
        totals = np.zeros(len(self.ids), np.int64)
        np.add.at(totals, self.left, self.copies[self.right])
        np.add.at(totals, self.right, self.copies[self.left])
        return totals

    def roots(self) -> np.ndarray:
        """Return the smallest id in each text's connected component within this tile."""
        roots = self.ids.copy()
        while (roots[self.left] != roots[self.right]).any():
            np.minimum.at(roots, self.left, roots[self.right])
            np.minimum.at(roots, self.right, roots[self.left])
        return roots


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets by multiplying incidence matrices."""
    values = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    order = np.argsort(values)
    is_repeat = np.diff(values[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    set_indices = set_indices[order[equals_prev | equals_next]]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, columns[-1] + 1 if len(columns) else 0, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def verify_tiles(batches: Batches, width: int, threshold: float) -> Iterator[TileLinks]:
    """Yield each tile's matching pairs from rows of ``low``, ``high``, ``block``, ``id``, ``copies`` and ``text``.

    A tile is keyed by its block ids, ``low`` and ``high``, and its rows must be contiguous.
    """

    def iter_rows() -> Iterator[tuple]:
        for batch in split_batches(batches):
            shingles = shingle(batch["text"], width)
            columns = (
                batch[name].to_numpy().tolist()
                for name in ("low", "high", "block", "id", "copies")
            )
            yield from zip(
                *columns, (shingles.distinct(index) for index in range(len(batch)))
            )

    for (low, high), tile in groupby(iter_rows(), itemgetter(0, 1)):
        _, _, blocks, ids, copies, shingle_sets = zip(*tile)
        left, right = (
            np.flatnonzero(np.array(blocks) == block_id) for block_id in (low, high)
        )
        sizes = np.array([len(members) for members in shingle_sets])
        intersections = _compute_intersection_sizes(list(shingle_sets), left, right)
        similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
        match_rows, match_cols = np.nonzero(
            (np.triu(similarity, 1) if low == high else similarity) >= threshold
        )
        yield TileLinks(
            np.array(ids),
            np.array(copies),
            left[match_rows],
            right[match_cols],
            similarity[match_rows, match_cols],
        )
