"""Compute the connected components of an edge table using iterative joins."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from casewright.llm.salting import with_group_aggregates
from casewright.plans.lineage import checkpoint_with_metric


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its component's ``root``, given edges from ``id`` to a smaller ``parent``.

    The row count is preserved. The root is the component's smallest id and has no row of its own. Iterations alternate
    small-star and large-star steps, linking each node's smaller or larger neighbours to the neighbourhood minimum,
    until only stars remain (Kiveris et al., 2014). In practice this converges in a logarithmic number of iterations,
    each of which is checkpointed.
    """
    symmetric_edges = "inline(array(struct(id as node, parent as other), struct(parent as node, id as other)))"
    for neighbour_filter in cycle(["other < node", "other > node"]):
        aggregates = {"low": F.min("other"), "high": F.max("other")}
        neighbours = with_group_aggregates(
            edges.selectExpr(symmetric_edges), ["node"], "other", **aggregates
        )
        neighbours, n_unconverged = checkpoint_with_metric(
            neighbours, expr("count_if(low < node and low < high)")
        )
        edges = neighbours.filter(neighbour_filter).selectExpr(
            "if(other = least(low, node), node, other) as id",
            "least(low, node) as parent",
        )
        if not n_unconverged:
            return edges.withColumnRenamed("parent", "root")
