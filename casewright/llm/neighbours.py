"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each query probes the index cells, nearest first, until it reaches its candidate budget. The candidates are then
reranked by exact inner product. The budget is calibrated against a brute-force search on a sample of the queries.

Entries are ordered by cell and split into equal-sized shards, so a skewed cell spans several shards. Each shard is
cogrouped with bounded groups of the queries that probe it, and each group returns only its top k entries per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casewright.llm.multi_index import Codebooks
from casewright.llm.salting import with_group_aggregates
from casewright.llm.sampling import bounded_sample
from casewright.llm.tasks import Batches, lengths_to_offsets, ranges, share
from casewright.operators.keyed import first_per_key, top_n_per_key
from casewright.plans.concurrency import repartition_across_cores
from casewright.plans.lineage import checkpoint_frame, checkpoint_with_metric

# Maximum sample sizes for fitting the codebooks and for measuring recall.
TRAINING_ROWS = 32_768
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.95
# Codebooks are sized for about this many entries per cell. The centroid cap limits the cell size table to 8 MB.
CELL_ENTRIES = 24
MAX_CENTROIDS = 1024
# Average number of entries per shard, and of queries per group within a shard.
SHARD_ENTRIES = 8192
GROUP_QUERIES = 1024
_BLOCK_QUERIES = 256
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)


@dataclass(frozen=True)
class MultiIndex:
    """The indexed ``entries`` (``vec_id``, ``embedding``, ``cell``), the quantiser, and the entry count per cell."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector that contains no nulls.

    Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are treated as zero-padded.
    """
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    valid_df = vectors.where(is_valid).select(col("vec_id").cast("bigint"), "embedding")
    return first_per_key(valid_df, ["vec_id"], ["embedding"])


def _to_matrix(batch: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    vectors = pa.chunked_array(batch["embedding"]).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def build_multi_index(
    vectors: DataFrame, training_rows: int = TRAINING_ROWS
) -> MultiIndex:
    """Index all rows that pass ``filter_valid_vectors``, fitting the codebooks on at most ``training_rows`` of them."""
    size_stats = struct(F.count("*"), F.max(size("embedding")))
    vectors, (count, max_length) = checkpoint_with_metric(
        filter_valid_vectors(vectors), size_stats
    )
    dimensions = max(max_length or 0, 2)
    sample_table = bounded_sample(vectors, "vec_id", training_rows, count).toArrow()
    sample = (
        _to_matrix(sample_table, dimensions) if count else np.zeros((1, dimensions))
    )
    codebooks = Codebooks.fit(
        sample, min(math.isqrt(count // CELL_ENTRIES) + 1, MAX_CENTROIDS)
    )

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(codebooks.cells(_to_matrix(batch, dimensions)), pa.int32()),
            )

    return _index_entries(
        vectors.mapInArrow(assign_cells, f"{vectors.schema.toDDL()}, cell int"),
        codebooks,
    )


def _index_entries(entries: DataFrame, codebooks: Codebooks) -> MultiIndex:
    entries = checkpoint_frame(entries)
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes)


class _Reranker:
    """Reranks a bounded set of entries by exact inner product, one block of queries at a time."""

    def __init__(self, entries: pa.Table | pa.RecordBatch, dimensions: int, k: int):
        entries = entries.sort_by("cell")
        self.ids = entries["vec_id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = _to_matrix(entries, dimensions)
        self.k = k

    def hits(self, queries: pa.Table) -> Batches:
        """Yield each query's top k entries within its ``cells``, or across all entries if that column is absent."""
        for block in queries.combine_chunks().to_batches(_BLOCK_QUERIES):
            vectors = _to_matrix(block, self.vectors.shape[1])
            has_probes = "cells" in block.schema.names
            scores = (
                self._probed_scores(vectors, block["cells"])
                if has_probes
                else vectors @ self.vectors.T
            )
            yield self._best(block["vec_id"].to_numpy(), vectors, scores)

    def _probed_scores(self, queries: np.ndarray, probes: pa.ListArray) -> np.ndarray:
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        cells = probes.flatten().to_numpy()
        query_rows = np.repeat(np.arange(len(queries)), probes.value_lengths())
        order = np.argsort(cells)
        cells, cell_starts = np.unique(cells[order], return_index=True)
        bounds = zip(
            np.searchsorted(self.cells, cells),
            np.searchsorted(self.cells, cells, side="right"),
        )
        for (start, stop), rows in zip(
            bounds, np.split(query_rows[order], cell_starts[1:])
        ):
            scores[rows, start:stop] = queries[rows] @ self.vectors[start:stop].T
        return scores

    def _best(
        self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        scores[query_ids[:, None] == self.ids] = -np.inf
        rank = min(self.k, len(self.ids))
        # Rounding error in a matrix product depends on position. Rescore candidates down to a tolerance below the k-th
        # score using a fixed summation order, so that identical vectors tie exactly regardless of position.
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(self.vectors).max()
        threshold = np.maximum(
            np.partition(scores, -rank, axis=1)[:, -rank] - tolerance,
            np.finfo(float).min,
        )
        rows, entries = np.divmod(
            np.flatnonzero(scores >= threshold[:, None]), len(self.ids)
        )
        exact_scores = sum(
            left[rows] * right[entries]
            for left, right in zip(queries.T, self.vectors.T)
        )
        order = np.lexsort((self.ids[entries], -exact_scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k]
        columns = [
            query_ids[rows[top_k]],
            self.ids[entries[top_k]],
            exact_scores[top_k],
            self.cells[entries[top_k]],
        ]
        return pa.record_batch(columns, _HITS_SCHEMA)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k)


def _iter_cells(
    codebooks: Codebooks, cell_sizes: list[int], query: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the non-empty cells in probe order, each with the cumulative entry count of the preceding cells."""
    entries_seen = 0
    for cell in codebooks.traverse(query):
        if cell_sizes[cell]:
            yield cell, entries_seen
            entries_seen += cell_sizes[cell]


def estimate_search_budgets(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    sample_size: int = CALIBRATION_QUERIES,
) -> np.ndarray:
    """Return the minimum search budget needed to find each true neighbour of a sample of valid queries.

    The ground truth comes from a brute-force scan of all entries. A budget's measured recall is the fraction of the
    returned values that do not exceed it.
    """
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes.tolist()
    sample = bounded_sample(
        queries.select("vec_id", "embedding"), "vec_id", sample_size, queries.count()
    ).toArrow()

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            yield from _Reranker(batch, codebooks.dimensions, k).hits(sample)

    exact_hits = _top_k_hits(
        index.entries.mapInArrow(search_brute_force, from_arrow_schema(_HITS_SCHEMA)), k
    )
    ground_truth = dict(
        exact_hits.groupBy("query_id").agg(collect_list("cell")).collect()
    )
    budgets = []
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), _to_matrix(sample, codebooks.dimensions)
    ):
        remaining_cells = ground_truth.get(query_id, [])
        cell_iter = _iter_cells(codebooks, cell_sizes, query)
        while remaining_cells:
            cell, entries_seen = next(cell_iter)
            while cell in remaining_cells:
                remaining_cells.remove(cell)
                budgets.append(entries_seen + 1)
    return np.sort(budgets)


def _build_probes(
    queries: DataFrame, index: MultiIndex, budget: int, shard_entries: int
) -> DataFrame:
    """Return one row per query and probed shard, with the ``cells`` that the query probes in that shard."""
    load_broadcast = share(queries.sparkSession, (index.codebooks, index.cell_sizes))

    def route_queries(batches: Batches) -> Batches:
        codebooks, cell_sizes = load_broadcast()
        size_list = cell_sizes.tolist()
        offsets = lengths_to_offsets(cell_sizes)
        first_shards = offsets[:-1] // shard_entries
        last_shards = (offsets[1:] - 1) // shard_entries
        for block in (
            block
            for batch in batches
            for block in pa.table(batch).to_batches(_BLOCK_QUERIES)
        ):
            rows, shards, probed_cells = [], [], []
            for row, query in enumerate(_to_matrix(block, codebooks.dimensions)):
                cell_iter = takewhile(
                    lambda probe: probe[1] < budget,
                    _iter_cells(codebooks, size_list, query),
                )
                cells = np.sort(np.fromiter((cell for cell, _ in cell_iter), np.int32))
                shard_counts = last_shards[cells] - first_shards[cells] + 1
                probed_shards, shard_starts = np.unique(
                    ranges(first_shards[cells], shard_counts), return_index=True
                )
                rows += [row] * len(probed_shards)
                shards += probed_shards.tolist()
                probed_cells += np.split(np.repeat(cells, shard_counts), shard_starts)[
                    1:
                ]
            routed = block.take(pa.array(rows, pa.int64())).append_column(
                "shard", pa.array(shards, pa.int64())
            )
            yield routed.append_column(
                "cells", pa.array(probed_cells, pa.list_(pa.int32()))
            )

    return repartition_across_cores(queries, "vec_id").mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, shard bigint, cells array<int>"
    )


def _assign_shards(index: MultiIndex, shard_entries: int) -> DataFrame:
    """Add a ``shard`` column by hashing each entry to a position within its cell's offset range."""
    load_cell_sizes = share(index.entries.sparkSession, index.cell_sizes)

    def map_hashes_to_shards(batches: Batches) -> Batches:
        cell_sizes = load_cell_sizes()
        offsets = lengths_to_offsets(cell_sizes)
        for batch in batches:
            cells = batch["cell"].to_numpy()
            positions = offsets[cells] + batch["shard"].to_numpy() % cell_sizes[cells]
            yield batch.drop_columns("shard").append_column(
                "shard", pa.array(positions // shard_entries)
            )

    entries = index.entries.withColumn("shard", xxhash64("vec_id"))
    return entries.mapInArrow(map_hashes_to_shards, entries.schema)


def search_multi_index(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    shard_entries: int = SHARD_ENTRIES,
    group_queries: int = GROUP_QUERIES,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per query that passes ``filter_valid_vectors``, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double precision. Ties go
    to the smaller id. A query has fewer than ``k`` rows only if the index has fewer than ``k`` other entries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("A search needs k of at least 1 and a recall in (0, 1].")
    # Duplicate vectors tie and ties go to the smaller id, so only the first k + 1 can appear in any query's top k.
    index = _index_entries(
        top_n_per_key(index.entries, ["embedding"], ["vec_id"], k + 1).drop("rank"),
        index.codebooks,
    )
    queries, num_entries = checkpoint_frame(filter_valid_vectors(queries)), int(
        index.cell_sizes.sum()
    )
    min_budgets = estimate_search_budgets(index, queries, k)
    budget = max(
        (
            int(np.quantile(min_budgets, recall, method="higher"))
            if len(min_budgets)
            else 0
        ),
        k + 1,
    )
    shard_entries = num_entries // (num_entries // shard_entries + 1) + 1

    probes = checkpoint_frame(_build_probes(queries, index, budget, shard_entries))
    num_groups = ceil(col("group_size") / group_queries)
    salted_probes = with_group_aggregates(probes, ["shard"], "vec_id").withColumn(
        "group", pmod(xxhash64("vec_id"), num_groups)
    )
    shard_groups = probes.groupBy("shard").agg(F.count("*").alias("group_size"))
    shard_groups = shard_groups.select(
        "shard", explode(sequence(lit(0), num_groups - 1)).alias("group")
    )
    entries = _assign_shards(index, shard_entries).join(
        checkpoint_frame(shard_groups), "shard"
    )
    dimensions = index.codebooks.dimensions

    def rerank(queries: pa.Table, entries: pa.Table) -> pa.Table:
        hits = (
            _Reranker(entries, dimensions, k).hits(queries)
            if len(entries) and len(queries)
            else []
        )
        return pa.Table.from_batches(hits, _HITS_SCHEMA)

    salted_probes, entries = (
        repartition_across_cores(df, "shard", "group").groupBy("shard", "group")
        for df in (salted_probes, entries)
    )
    hits = salted_probes.cogroup(entries).applyInArrow(
        rerank, from_arrow_schema(_HITS_SCHEMA)
    )
    return _top_k_hits(hits, k).select("query_id", "rank", "vec_id", "score")
