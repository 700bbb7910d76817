"""LSH forest (Bawa, Condie and Ganesan, WWW 2005) with each trie stored as a sorted list of labels.

A signature gives one label per tree. Two texts with Jaccard similarity s share the first d digits of a label with
probability s^d, so the false negative probability over L trees is (1 - s^d)^L. Starting from its full labels, each
text's prefix is shortened until the probability of missing any of its matches meets the recall target. Texts in large
clusters have more matches to miss, so they need shorter prefixes than isolated texts. Each pair is covered by the
bound of the text with the longer prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lpad,
    sequence,
    substr,
    unhex,
    when,
    xxhash64,
)

from casewright.llm.salting import with_group_aggregates
from casewright.llm.tasks import Batches
from casewright.llm.words import encode_utf8
from casewright.plans.lineage import checkpoint_frame

# Each label is prefixed with its tree index as one extra digit.
_DIGIT_BYTES = 2
_MAX_DEPTH = 32


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest parameters.

    ``recall`` is the target probability of finding all of a text's matches, even if all are exactly at ``threshold``.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        if self.miss_chance(1) > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}."
            )

    def miss_chance(self, depth: int) -> float:
        """Return the probability that two texts at the threshold share no prefix of length ``depth`` in any tree."""
        return (1 - self.threshold**depth) ** self.trees

    def depth_for(self, num_matches: float) -> int:
        """Return the longest prefix length that meets the recall target for a text with ``num_matches`` matches."""
        valid_depths = (
            depth
            for depth in range(1, _MAX_DEPTH + 1)
            if num_matches * self.miss_chance(depth) <= 1 - self.recall
        )
        return max(valid_depths, default=1)

    @property
    def label_digits(self) -> int:
        return self.depth_for(1)

    @property
    def signature_digits(self) -> int:
        return self.trees * self.label_digits


def _label_prefix(depth: Column) -> Column:
    return substr("label", lit(1), (depth + 1) * _DIGIT_BYTES)


def _find_candidate_leaves(
    signatures: DataFrame, config: LshForestConfig, min_depth: int
) -> DataFrame:
    """Return leaves that may share ``min_depth`` digits with another, with their longest common prefix length (``shared``).

    In sorted order, a leaf's longest common prefix is with an adjacent leaf. Range partitioning by id as well as label
    spreads hot nodes across tasks.
    """
    digits = config.label_digits

    def filter_by_common_prefix(batches: Batches) -> Batches:
        for batch in batches:
            labels = np.frombuffer(
                b"".join(encode_utf8(batch["label"])), ">u2"
            ).reshape(-1, digits + 1)
            prefix_lengths = (
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
                - 1
            )
            # Neighbours across batch boundaries are unknown, so assume they match in full.
            prefix_lengths = np.pad(prefix_lengths, 1, constant_values=digits)
            max_lengths = np.maximum(prefix_lengths[1:], prefix_lengths[:-1]).astype(
                np.int32
            )
            yield batch.append_column("shared", pa.array(max_lengths)).filter(
                max_lengths >= min_depth
            )

    label_bytes = digits * _DIGIT_BYTES
    tree_prefix = unhex(lpad(F.hex("tree"), 2 * _DIGIT_BYTES, "0"))
    label = concat(
        tree_prefix,
        substr("signature", col("tree") * label_bytes + 1, lit(label_bytes)),
    )
    leaves = signatures.withColumn(
        "tree", explode(sequence(lit(0), lit(config.trees - 1)))
    )
    tries = (
        leaves.select(label.alias("label"), "id")
        .repartitionByRange("label", "id")
        .sortWithinPartitions("label")
    )
    return tries.mapInArrow(
        filter_by_common_prefix, "label binary, id bigint, shared int"
    )


def _stopping_depth(
    num_collisions: Column, config: LshForestConfig, min_depth: int
) -> Column:
    """Return the prefix length to use for a text, given its number of full-label collisions."""
    # The divisor is the minimum expected number of collisions per match, so this estimates an upper bound on matches.
    estimated_matches = num_collisions / (
        config.trees * config.threshold**config.label_digits
    )
    depths = range(config.label_digits, min_depth, -1)
    valid_depths = (
        when(estimated_matches * config.miss_chance(depth) <= 1 - config.recall, depth)
        for depth in depths
    )
    return coalesce(*valid_depths, lit(min_depth))


def find_shared_nodes(
    signatures: DataFrame, num_texts: int, config: LshForestConfig
) -> DataFrame:
    """Return the shared trie ``nodes`` of each text that collides with another.

    ``signatures`` holds ``num_texts`` rows of ``id`` and ``signature``. Each node has a ``key``, a ``size`` and a
    ``lead`` (the minimum id hash in its subtree). Two texts are candidates if they share a node; the pairs themselves
    are never materialised.
    """
    min_depth = config.depth_for(max(num_texts, 1))
    levels = explode(sequence(lit(min_depth), "shared"))
    ancestors = checkpoint_frame(
        _find_candidate_leaves(signatures, config, min_depth)
    ).withColumn("level", levels)
    ancestors = ancestors.select(
        "id", "level", xxhash64(_label_prefix(col("level"))).alias("key")
    )
    collisions = (
        with_group_aggregates(
            ancestors, ["key"], "id", min_size=2, lead=F.min(xxhash64("id"))
        )
        .groupBy("id")
        .agg(
            expr(
                f"sum(if(level = {config.label_digits}, group_size - 1, 0)) as meetings"
            ),
            expr("collect_list(struct(key, level, group_size as size, lead)) as nodes"),
        )
    )
    depth = _stopping_depth(col("meetings"), config, min_depth)
    return collisions.filter("meetings > 0").select(
        "id", F.filter("nodes", lambda node: node.level >= depth).alias("nodes")
    )
