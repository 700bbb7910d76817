"""Tests that multi-index nearest-neighbour search has high recall and is exact when full recall is requested."""

import math

import numpy as np
import pytest

from casewright.llm.multi_index import Codebooks
from casewright.llm.neighbours import (
    build_multi_index,
    estimate_search_budgets,
    search_multi_index,
)
from tests.llm.support import create_df, sort_rows, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    """Yield (query ID, rank, neighbour ID, score) for each query's exact top-k neighbours by inner product."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        top_k = [
            position
            for position in np.lexsort((ids, -scores))[: k + 1]
            if ids[position] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[position]), float(scores[position]))
            for rank, position in enumerate(top_k, 1)
        )


def test_traverse_visits_all_cells_in_ascending_distance_order():
    rng = np.random.RandomState(0)
    codebooks = Codebooks.fit(rng.randn(500, 7), 9)
    query = rng.randn(7)
    distances = -np.add.outer(
        codebooks.first @ query[:4], codebooks.second @ query[4:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(distances).tolist()


def test_partial_scan_reaches_target_recall_with_many_duplicates(spark):
    rng = np.random.RandomState(1)
    clustered = rng.randn(30, 16)[rng.randint(30, size=6000)] + 0.4 * rng.randn(
        6000, 16
    )
    matrix = clustered * rng.uniform(1, 2, (6000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_multi_index(vectors_df, training_rows=2000)
    queries = vectors_df.filter("vec_id % 10 = 0")
    actual = collect_tuples(
        search_multi_index(index, queries, 10, shard_entries=500, group_queries=50)
    )
    expected = {
        (query, neighbour, score)
        for query, _, neighbour, score in brute_force_neighbours(
            vectors, range(0, 6000, 10), 10
        )
    }
    assert index.cell_sizes.sum() == 6000
    assert len(actual) == len(expected)
    assert len(
        expected & {(query, neighbour, score) for query, _, neighbour, score in actual}
    ) >= 0.9 * len(expected)
    assert np.median(estimate_search_budgets(index, queries, 10)) < 600


def test_search_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {
        0: [1, 2, 3],
        5: [1, 0, 0],
        4: [1, 0, 0],
        3: [0, 0.5, 0],
        2: [-1, -1, -1],
        1: [3e38, 3e38, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 1],
        [math.nan, 1, 1],
        [1, 1, -math.inf],
    ]
    rows = [
        *{**valid_vectors, 5: [1]}.items(),
        (0, valid_vectors[0]),
        (2, [9, 9, 9]),
        (None, [7, 7, 7]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    actual = search_multi_index(build_multi_index(vectors_df), vectors_df, 20)
    assert collect_tuples(actual) == sort_rows(
        brute_force_neighbours(valid_vectors, valid_vectors, 20)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    assert (
        search_multi_index(build_multi_index(vectors_df), vectors_df, 3).collect() == []
    )
