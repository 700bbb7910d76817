"""Graph traversal to arbitrary depth using iterative joins.

Nodes are identified by a scope column and a node id; edges never cross scopes. Every iteration is checkpointed,
so query plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from casewright.operators.keyed import lookup_join
from casewright.plans.lineage import checkpoint_with_metric

# Maximum ratio of known paths to edges. Above it, the stride stops growing to limit join fan-out.
_MAX_BRANCHING = 32


def resolve_chains(nodes: DataFrame, scope_col: str) -> DataFrame:
    """Return each node's chain ``end`` and the ``hops`` to it, given at most one edge per node (``node``, ``next``).

    A chain ends at a node whose ``next`` is null, or at an id missing from ``nodes``. Chains that reach a cycle have
    null in both columns. Pointer jumping doubles the distance each iteration, so n edges take log n iterations.
    """
    chains = nodes.select(
        scope_col,
        "node",
        coalesce("next", "node").alias("end"),
        col("next").isNotNull().cast("bigint").alias("hops"),
        col("next").isNotNull().alias("moving"),
    )
    chains, active_count = checkpoint_with_metric(chains, count_if("moving"))
    while active_count:
        successors = chains.select(
            scope_col,
            col("node").alias("end"),
            struct("end", "hops", "moving").alias("onward"),
        )
        advanced = lookup_join(
            chains.filter("moving"), successors, [scope_col, "end"]
        ).select(
            scope_col,
            "node",
            coalesce("onward.end", "end").alias("end"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.moving", lit(False)).alias("moving"),
        )
        chains, remaining_count = checkpoint_with_metric(
            advanced.unionByName(chains.filter("not moving")), count_if("moving")
        )
        # Each iteration resolves a node of every unfinished acyclic chain. If none was resolved, only cycles remain.
        active_count = remaining_count if remaining_count < active_count else 0
    return chains.select(
        scope_col,
        "node",
        *(when(~col("moving"), col(name)).alias(name) for name in ("end", "hops")),
    )


def shortest_path_lengths(edges: DataFrame, scope_col: str) -> DataFrame:
    """Return the minimum ``hops`` for each pair of distinct, connected nodes, given ``source`` to ``target`` edges.

    Runs a breadth-first search from all nodes at once. Each iteration extends the frontier by all paths of up to
    ``stride`` edges. The stride doubles while the path count is low, so long chains need few iterations, while a
    dense graph, which is shallow anyway, is never joined with its own transitive closure.
    """
    pair_keys = [scope_col, "source", "target"]
    has_distinct_endpoints = col("source") != col("target")
    hops = col("hops")
    paths = (
        edges.filter(has_distinct_endpoints)
        .select(*pair_keys)
        .distinct()
        .withColumn("hops", lit(1))
    )
    paths, edge_count = checkpoint_with_metric(paths, count("*"))
    depth = stride = 1
    path_count = new_path_count = edge_count
    while new_path_count:
        if path_count <= _MAX_BRANCHING * edge_count:
            stride = depth
        frontier = paths.filter(hops == depth).select(
            scope_col, "source", col("target").alias("via")
        )
        extensions = paths.filter(hops <= stride).withColumnRenamed("source", "via")
        candidates = lookup_join(
            frontier, extensions, [scope_col, "via"], "inner"
        ).select(*pair_keys, (hops + depth).alias("hops"))
        shortest = (
            paths.unionByName(candidates.filter(has_distinct_endpoints))
            .groupBy(*pair_keys)
            .agg(F.min(hops).alias("hops"))
        )
        paths, new_path_count = checkpoint_with_metric(shortest, count_if(hops > depth))
        path_count += new_path_count
        depth += stride
    return paths
