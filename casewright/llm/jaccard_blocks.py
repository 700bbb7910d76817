"""Partition candidate texts into bounded-size blocks and select the block pairs (tiles) to compare.

Tiles are returned as one row per tile and text, sorted by the block ids ``low`` and ``high``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    isnull,
    pmod,
    struct,
)

from casewright.llm.salting import join_with_known_salts, salts, with_group_aggregates
from casewright.operators.frames import union_by_name
from casewright.plans.concurrency import repartition_across_cores
from casewright.plans.lineage import checkpoint_frame

# Upper bounds on the average number of texts and shingles per block.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 2**19


def assign_blocks(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Assign each candidate a ``block``: one hash bucket (``part``) of its blocking key (``home``).

    Colliding texts usually share the same minimum-hash neighbour, so blocking on it keeps each group in few blocks and
    tiles. Texts with the same ``root`` are already known to be connected and get their own blocking key.
    """
    keyed = candidates.withColumn("home", coalesce("root", array_min("nodes.lead")))
    keyed = with_group_aggregates(keyed, ["home"], "id", shingles=F.sum("size"))
    num_buckets = ceil(
        greatest(col("group_size") / block_texts, col("shingles") / BLOCK_SHINGLES)
    )
    blocks = keyed.withColumn("part", pmod(F.hash("id"), num_buckets)).selectExpr(
        "root",
        "home",
        "part",
        "xxhash64(home, part) as block",
        "id",
        "copies",
        "text",
        "nodes.key as nodes",
    )
    return checkpoint_frame(blocks)


def _find_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the (``block``, ``partner``) pairs that share a trie node, including self-pairs."""
    block_nodes = blocks.selectExpr("block", "explode(nodes) as node")
    blocks_by_node = block_nodes.groupBy("node").agg(collect_set("block").alias("met"))
    return blocks_by_node.selectExpr("explode(met) as block", "met").selectExpr(
        "block", "explode(met) as partner"
    )


def _replicate_to_tiles(texts: DataFrame) -> DataFrame:
    rows = texts.withColumn("partner", explode("partners")).selectExpr(
        "least(block, partner) as low",
        "greatest(block, partner) as high",
        "block",
        "id",
        "copies",
        "text",
    )
    return repartition_across_cores(rows, "low", "high").sortWithinPartitions(
        "low", "high"
    )


def _build_tiles(blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
    partners = block_pairs.groupBy("block").agg(
        collect_set("partner").alias("partners")
    )
    return _replicate_to_tiles(blocks.join(partners, "block"))


def build_all_tiles(blocks: DataFrame) -> DataFrame:
    """Build tiles covering every candidate pair."""
    return _build_tiles(blocks, _find_block_pairs(blocks))


def build_spanning_tiles(blocks: DataFrame) -> DataFrame:
    """Build a few tiles per block that are likely to connect each group.

    The tiles form a binary tree over the blocks of each blocking key, and pair up tree roots that share a trie node.
    """
    tree = blocks.selectExpr(
        "block", "xxhash64(home, part div 2) as partner"
    ).distinct()
    return _build_tiles(
        blocks,
        union_by_name(
            [
                tree,
                tree.toDF("partner", "block"),
                _find_block_pairs(blocks.filter("part = 0")),
            ]
        ),
    )


def build_cross_component_tiles(blocks: DataFrame) -> DataFrame:
    """Build tiles covering every candidate pair that is not already in the same component (``root``).

    Each text is replicated only to the blocks it collides with, so one outlier does not replicate its whole block.
    """
    text_nodes = blocks.selectExpr(
        "id", "block", "struct(root) as kin", "explode(nodes) as node"
    )
    node_components = text_nodes.groupBy("node", "kin").agg(
        collect_set("block").alias("blocks"), salts("id")
    )
    node_components = node_components.withColumn(
        "around", collect_list(struct("kin", "blocks")).over(Window.partitionBy("node"))
    )
    unresolved = F.filter(
        "around", lambda other: isnull("kin.root") | (other.kin != col("kin"))
    )
    collisions = node_components.select(
        "node", "kin", "salts", flatten(unresolved.blocks).alias("met")
    ).filter("size(met) > 0")
    text_collisions = join_with_known_salts(
        text_nodes, collisions, ["node", "kin"], "id"
    )
    partners = text_collisions.groupBy("id").agg(
        array_distinct(flatten(collect_set("met"))).alias("partners")
    )
    return _replicate_to_tiles(blocks.join(partners, "id"))
