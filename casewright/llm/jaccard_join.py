"""Similarity self-join that finds near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with the same words are collapsed into one *text*, identified by their smallest id.
2. An LSH forest over the texts' MinHash signatures finds the trie nodes where candidates collide.
3. Candidates are partitioned into bounded-size *blocks* of neighbours. Two blocks that share a node form a *tile*. This
   spreads a large near-duplicate cluster over many tasks, and compares any two texts in at most one tile.
4. Each tile is verified exactly, using the 64-bit hashes of all its shingles. Deduplication only needs connected
   components, so it first connects large clusters with a few tiles per block, then skips their other internal tiles.

Words are split on whitespace and lowercased, and a text shorter than the shingle width yields one shingle. Texts
without words and rows with a null id never match. Rows that share an id are treated as one document; if their texts
differ, the text with the smallest hash is used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_max,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from casewright.llm.components import find_component_roots
from casewright.llm.documents import select_with_text_hash
from casewright.llm.jaccard_blocks import (
    BLOCK_TEXTS,
    build_all_tiles,
    assign_blocks,
    build_spanning_tiles,
    build_cross_component_tiles,
)
from casewright.llm.jaccard_tiles import verify_tiles
from casewright.llm.lsh_forest import LshForestConfig, find_shared_nodes
from casewright.llm.salting import join_with_known_salts, salts, with_group_aggregates
from casewright.llm.shingles import shingle
from casewright.llm.tasks import Batches, split_batches
from casewright.operators.frames import union_by_name
from casewright.operators.keyed import broadcast_if_small, first_per_key
from casewright.plans.lineage import checkpoint_frame, checkpoint_with_metric

SHINGLE_WORDS = 5
_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity join before verification: document signatures (``signed``), distinct ``texts`` and ``candidates``."""

    docs: DataFrame
    signed: DataFrame
    texts: DataFrame
    candidates: DataFrame
    width: int
    threshold: float
    block_texts: int

    @cached_property
    def tiles(self) -> DataFrame:
        """Tiles covering every candidate pair."""
        return build_all_tiles(self._blocks(self.candidates))

    def members(self) -> DataFrame:
        """Map the ``doc_id`` of each non-blank document to the ``id`` of its distinct text."""
        return join_with_known_salts(
            self.signed, self.texts, ["fingerprint"], "doc_id"
        ).select("doc_id", "id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts (``left_id`` < ``right_id``) with their ``similarity``."""
        width, threshold = self.width, self.threshold

        def emit_pairs(batches: Batches) -> Batches:
            for tile in verify_tiles(batches, width, threshold):
                left, right = np.sort(
                    [tile.ids[tile.left], tile.ids[tile.right]], axis=0
                )
                yield pa.record_batch(
                    {"left_id": left, "right_id": right, "similarity": tile.similarity}
                )

        return self.tiles.mapInArrow(
            emit_pairs, "left_id bigint, right_id bigint, similarity double"
        )

    def classes(self) -> DataFrame:
        """Return one row per ``doc_id`` with ``class_id`` (the smallest id in its connected component) and ``n_links``.

        ``n_links`` counts the other documents it matches, including exact duplicates. Each tile emits one row per text
        rather than per pair, so the row count does not grow quadratically with cluster size.
        """
        return self._classes(self._summaries(self.tiles))

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the full rows of the smallest ``doc_id`` in each connected component."""
        duplicate_ids = (
            self._classes(self._connections())
            .filter("class_id != doc_id")
            .select("doc_id")
        )
        return self.docs.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        ).select(self.docs["*"])

    def _blocks(self, candidates: DataFrame) -> DataFrame:
        return assign_blocks(
            candidates.withColumn("root", lit(None).cast("bigint")), self.block_texts
        )

    def _connections(self) -> DataFrame:
        """Return summaries that give the same components as verifying all tiles, but with incomplete match counts."""
        hot_candidates = self.candidates.filter(
            array_max("nodes.size") > self.block_texts
        )
        if hot_candidates.isEmpty():
            return self._summaries(
                build_cross_component_tiles(self._blocks(self.candidates))
            )
        roots = find_component_roots(
            self._summaries(build_spanning_tiles(self._blocks(hot_candidates))).filter(
                "parent < id"
            )
        )
        members = roots.selectExpr("explode(array(id, root)) as id", "root").distinct()
        large_components = with_group_aggregates(
            members, ["root"], "id", min_size=self.block_texts
        ).select("id", "root")
        large_components = broadcast_if_small(large_components)
        blocks = assign_blocks(
            self.candidates.join(large_components, "id", "left"), self.block_texts
        )
        return union_by_name(
            [
                self._summaries(build_cross_component_tiles(blocks)),
                roots.withColumnRenamed("root", "parent"),
            ]
        )

    def _summaries(self, tiles: DataFrame) -> DataFrame:
        """Return the match count (``links``) and smallest connected id (``parent``) per tile and matched text ``id``."""
        width, threshold = self.width, self.threshold

        def summarise_tiles(batches: Batches) -> Batches:
            verified_tiles = verify_tiles(batches, width, threshold)
            rows = (
                np.array([tile.ids, tile.roots(), tile.linked_documents()])
                for tile in verified_tiles
            )
            for batch in batched(rows, _TILES_PER_BATCH):
                ids, parents, match_counts = np.hstack(batch)
                yield pa.record_batch(
                    {"id": ids, "parent": parents, "links": match_counts}
                ).filter(match_counts > 0)

        return checkpoint_frame(
            tiles.mapInArrow(summarise_tiles, "id bigint, parent bigint, links bigint")
        )

    def _classes(self, summaries: DataFrame) -> DataFrame:
        combined = union_by_name(
            [
                self.texts,
                summaries,
                find_component_roots(summaries.filter("parent < id")),
            ]
        )
        texts = combined.groupBy("id").agg(
            coalesce(F.min("root"), "id").alias("root"),
            expr("max(copies) - 1 + zeroifnull(sum(links)) as links"),
            *(any_value(name, True).alias(name) for name in ("fingerprint", "salts")),
        )
        return join_with_known_salts(
            self.signed, texts, ["fingerprint"], "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "coalesce(root, doc_id) as class_id",
            "zeroifnull(links) as n_links",
        )


def jaccard_join(
    docs: DataFrame,
    config: LshForestConfig = LshForestConfig(),
    width: int = SHINGLE_WORDS,
    block_texts: int = BLOCK_TEXTS,
) -> JaccardJoin:
    """Find near-duplicate candidates in ``docs`` for a Jaccard similarity of at least ``config.threshold``."""
    hashed_docs = select_with_text_hash(
        docs.select("doc_id", when(isnotnull("doc_id"), col("text")).alias("text"))
    )
    signatures = checkpoint_frame(
        first_per_key(
            _compute_signatures(hashed_docs, config, width), ["doc_id"], ["text_hash"]
        )
    )
    texts = (
        signatures.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("id"),
            count("*").alias("copies"),
            salts("doc_id"),
            *(
                min_by(name, "doc_id").alias(name)
                for name in ("text_hash", "size", "signature")
            ),
        )
    )
    texts, num_texts = checkpoint_with_metric(texts, count("*"))

    collisions = find_shared_nodes(texts, num_texts, config).join(
        texts.select("id", "text_hash", "copies", "size"), "id"
    )
    collisions, max_node_size = checkpoint_with_metric(
        collisions, F.max(array_max("nodes.size"))
    )
    join_keys = ["id", "text_hash"]
    candidate_texts = hashed_docs.withColumnRenamed("doc_id", "id").join(
        broadcast_if_small(collisions.select(*join_keys)), join_keys
    )
    candidates = checkpoint_frame(
        candidate_texts.dropDuplicates(join_keys).join(collisions, join_keys)
    )
    if (max_node_size or 0) > block_texts:
        candidates = checkpoint_frame(
            _prune_false_candidates(candidates, width, config.threshold, block_texts)
        )
    return JaccardJoin(
        docs, signatures, texts, candidates, width, config.threshold, block_texts
    )


def _compute_signatures(
    docs: DataFrame, config: LshForestConfig, width: int
) -> DataFrame:
    """Compute each row's shingle count and, if it has shingles, their 128-bit fingerprint and MinHash signature."""

    def minhash_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles = shingle(batch["text"], width)
            sizes = np.diff(shingles.offsets)
            fingerprints = (
                xxhash.xxh3_128_digest(shingles.of(index))
                for index in shingles.filled()
            )
            signatures = map(
                bytes, shingles.signatures(config.signature_digits, config.seed)
            )
            indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
            result = batch.drop_columns("text").append_column("size", pa.array(sizes))
            for name, values in {
                "fingerprint": fingerprints,
                "signature": signatures,
            }.items():
                result = result.append_column(
                    name, pa.array(values, pa.binary()).take(indices)
                )
            yield result

    return docs.mapInArrow(
        minhash_batches,
        "doc_id bigint, text_hash bigint, size bigint, fingerprint binary, signature binary",
    )


def _prune_false_candidates(
    candidates: DataFrame, width: int, threshold: float, block_texts: int
) -> DataFrame:
    """Remove texts from hot nodes (those larger than ``block_texts``) where they provably have no match.

    Shared boilerplate can put many dissimilar documents in one node. A text can only match there if at least a
    ``threshold`` fraction of its shingles occurs in other texts in hot nodes, which a single frequency count checks.
    """

    def extract_shingle_sets(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles = shingle(batch["text"], width)
            shingle_sets = [
                shingles.distinct(index).view(np.int64) for index in range(len(batch))
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    hot_candidates = candidates.filter(array_max("nodes.size") > block_texts).select(
        "id", "text"
    )
    shingle_sets = hot_candidates.mapInArrow(
        extract_shingle_sets, "id bigint, shingles array<bigint>"
    )
    occurrences = shingle_sets.selectExpr(
        "id", "size(shingles) as size", "explode(shingles) as shingle"
    )
    shingle_counts = occurrences.groupBy("shingle").agg(
        count("*").alias("texts"), F.min("id").alias("id"), F.min("size").alias("size")
    )
    shared_fractions = (
        shingle_counts.filter("texts = 1")
        .groupBy("id")
        .agg(expr("(min(size) - count(*)) / min(size) as shared"))
    )
    false_positives = shared_fractions.filter(col("shared") < threshold)
    nodes = F.filter(
        "nodes", lambda node: isnull("shared") | (node.size <= block_texts)
    )
    return (
        candidates.join(false_positives, "id", "left")
        .withColumn("nodes", nodes)
        .filter("size(nodes) > 0")
        .drop("shared")
    )
