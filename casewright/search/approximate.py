"""Approximate nearest neighbor search using an inverted file (IVF) index (Sivic and Zisserman, 2003).

The n chunks of each index, source and year are clustered into about sqrt(n) cells. A request is compared with the
centroids of the cells that match its filters, and then only with the chunks in the nearest cells. The number of
cells to probe depends on the data, so it is calibrated for each index on a sample of its requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from casewright.operators.keyed import first_per_key, lookup_join, top_n_per_key
from casewright.plans.lineage import checkpoint_frame, checkpoint_with_metric
from casewright.search.ranking import DIMENSIONS, chunk_vectors, request_vectors
from casewright.search.requests import MAX_HITS
from casewright.search.tiles import FILTERS, best_hits, tile_layouts, vector_candidates

TARGET_RECALL = 0.97
# Number of requests sampled per index to calibrate its probe count.
CALIBRATION_REQUESTS = 200

_HIT_COLUMNS = ("call_id", "chunk_id", "rank", "score")
# Centroids are summed as fixed-point integers, so the result does not depend on aggregation order.
_FIXED_POINT_SCALE = 1e6


def _find_nearest_neighbors(
    requests: DataFrame, candidates: DataFrame, max_k: int
) -> DataFrame:
    return best_hits(
        vector_candidates(requests, candidates, tile_layouts(requests, candidates)),
        max_k,
    )


@dataclass(frozen=True)
class IVFIndex:
    """Chunks with their assigned ``cell``, and the cell centroids, stored as chunk rows keyed by cell id."""

    members: DataFrame
    centres: DataFrame
    dimensions: int

    @classmethod
    def build(cls, chunks: DataFrame, dimensions: int = DIMENSIONS) -> IVFIndex:
        """Sample seed chunks by hash, assign each chunk to its nearest seed, and compute the cell centroids."""
        group_keys = ["index_name", *FILTERS]
        vectors = chunk_vectors(chunks, dimensions)
        # For clustering, treat each combination of index, source and year as a separate index.
        scoped = vectors.withColumn("index_name", to_json(struct(*group_keys)))
        cell_counts = scoped.groupBy("index_name").agg(
            ceil(sqrt(count("*"))).alias("cells")
        )
        hashed = lookup_join(scoped, cell_counts, ["index_name"], "inner").withColumn(
            "draw", xxhash64("chunk_id")
        )
        seeds = checkpoint_frame(
            first_per_key(
                hashed, ["index_name", pmod("draw", "cells")], ["draw", "chunk_id"]
            )
        )
        queries = scoped.withColumnRenamed("chunk_id", "call_id").withColumn(
            "k", lit(1)
        )
        assignments = _find_nearest_neighbors(queries, seeds, 1).selectExpr(
            "call_id as chunk_id", "chunk_id as cell"
        )
        members = checkpoint_frame(vectors.join(assignments, "chunk_id"))
        scale = _FIXED_POINT_SCALE / sqrt(
            aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        centroids = (
            members.select(
                "cell",
                *group_keys,
                scale.alias("scale"),
                posexplode("vector").alias("axis", "value"),
            )
            .groupBy("cell", *group_keys, "axis")
            .agg(expr("sum(cast(value * scale as bigint)) as total"))
            .groupBy(col("cell").alias("chunk_id"), *group_keys)
            .agg(
                sort_array(collect_list(struct("axis", "total")))["total"]
                .cast("array<double>")
                .alias("vector")
            )
        )
        return cls(members, checkpoint_frame(centroids), dimensions)

    def _nearest_cells(self, queries: DataFrame, max_cells: int) -> DataFrame:
        return _find_nearest_neighbors(queries, self.centres, max_cells).selectExpr(
            "call_id", "chunk_id as cell", "rank as cell_rank"
        )

    def probes_for(
        self, requests: DataFrame, recall: float = TARGET_RECALL, max_k: int = MAX_HITS
    ) -> DataFrame:
        """Return the number of ``probes`` each queried index needs to reach ``recall`` on a sample of its requests.

        If exact search finds no hits for an index's sample, all of its cells are probed.
        """
        queries = request_vectors(requests, self.dimensions)
        sample = top_n_per_key(
            queries,
            ["index_name"],
            [xxhash64("call_id"), "call_id"],
            CALIBRATION_REQUESTS,
        )
        cell_counts = self.centres.groupBy("index_name").agg(
            count("*").cast("int").alias("cells")
        )
        sample, max_cells = checkpoint_with_metric(
            sample.drop("rank").join(cell_counts, "index_name"), F.max("cells")
        )
        exact_hits = _find_nearest_neighbors(sample, self.members, max_k).join(
            self.members.select("chunk_id", "cell"), "chunk_id"
        )
        ranked_cells = self._nearest_cells(
            sample.withColumn("k", col("cells")), max_cells or 1
        )
        hit_cell_ranks = exact_hits.join(ranked_cells, ["call_id", "cell"]).select(
            "call_id", "cell_rank"
        )
        probes = coalesce(ceil(percentile("cell_rank", recall)), F.max("cells")).cast(
            "int"
        )
        return (
            sample.join(hit_cell_ranks, "call_id", "left")
            .groupBy("index_name")
            .agg(probes.alias("probes"))
        )

    def search(
        self, requests: DataFrame, probes: DataFrame, max_k: int = MAX_HITS
    ) -> DataFrame:
        """Return each request's top ``k`` chunks from the nearest ``probes`` cells, with their exact ``score``."""
        probes, max_probes = checkpoint_with_metric(probes, F.max("probes"))
        queries = lookup_join(
            request_vectors(requests, self.dimensions), probes, ["index_name"], "inner"
        )
        nearest_cells = self._nearest_cells(
            queries.withColumn("k", col("probes")), max_probes or 1
        )
        cell_queries = checkpoint_frame(
            lookup_join(nearest_cells, queries, ["call_id"], "inner")
        )
        # For the final search, treat each cell as a separate index.
        cell_queries, members = (
            df.withColumn("index_name", col("cell"))
            for df in (cell_queries, self.members)
        )
        return _find_nearest_neighbors(cell_queries, members, max_k).select(
            *_HIT_COLUMNS
        )


def approximate_nearest_neighbors(
    requests: DataFrame, chunks: DataFrame, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each request's nearest chunks using IVF search, regardless of index size."""
    index = IVFIndex.build(chunks)
    requests = checkpoint_frame(requests.drop("query"))
    return index.search(requests, index.probes_for(requests, recall))
