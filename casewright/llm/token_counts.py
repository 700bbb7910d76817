"""Count the tokens per document in flat, unindexed token files.

Files of any size are split into blocks, and each block is searched for the separator id in one vectorised
comparison. A document can span many blocks, so a prefix scan over per-block summaries computes the number of
documents that end before each block and the end offset of the last one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from casewright.llm.files import open_file
from casewright.llm.tasks import Batches
from casewright.plans.concurrency import repartition_across_cores
from casewright.plans.lineage import checkpoint_frame

BLOCK_TOKENS = 4 * 2**20
# The prefix scan runs within groups of this many blocks and then across groups, so no task processes a whole file.
BLOCKS_PER_SCAN_GROUP = 4096


def count_tokens(
    files: DataFrame,
    separator_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    blocks_per_group: int = BLOCKS_PER_SCAN_GROUP,
) -> DataFrame:
    """Return one row per document in ``files`` (``path``, ``length``), reading ids as NumPy dtype ``id_type``.

    The output columns are ``path``, ``ordinal`` (zero-based), ``start`` (token offset), ``n_tokens`` (excluding the
    separator) and ``terminated``. Consecutive separators produce a document with 0 tokens. Tokens after a file's last
    separator form an unterminated document. Empty files and rows with nulls are skipped, and duplicate files are read
    once. A file that ends with a partial id raises an error, since it is truncated or uses a different dtype.
    """
    id_bytes = np.dtype(id_type).itemsize
    truncation_error = raise_error(
        concat("path", lit(f" does not hold a whole number of {id_bytes}-byte ids."))
    )
    file_tokens = when(
        col("length") % id_bytes == 0, expr(f"length div {id_bytes}")
    ).otherwise(truncation_error)
    file_sizes = (
        files.filter("path is not null and length > 0")
        .select("path", file_tokens.alias("file_tokens"))
        .distinct()
    )
    blocks = file_sizes.withColumn(
        "block",
        explode(sequence(lit(0), expr(f"(file_tokens - 1) div {block_tokens}"))),
    )

    def find_document_ends(batches: Batches) -> Batches:
        for batch in batches:
            for index, block in enumerate(batch.to_pylist()):
                offset = block["block"] * block_tokens
                count = min(block_tokens, block["file_tokens"] - offset)
                with open_file(block["path"]) as file:
                    ids = np.frombuffer(
                        file.read_at(count * id_bytes, offset * id_bytes),
                        id_type,
                        count,
                    )
                ends = offset + np.flatnonzero(ids == separator_id)
                if offset + count == block["file_tokens"] and ids[-1] != separator_id:
                    ends = np.append(ends, offset + count)
                yield batch.slice(index, 1).append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    schema = "path string, file_tokens bigint, block bigint, ends array<bigint>"
    block_ends = checkpoint_frame(
        repartition_across_cores(blocks, "path", "block").mapInArrow(
            find_document_ends, schema
        )
    )
    scanned_blocks = block_ends.join(
        _exclusive_prefix_scan(block_ends, blocks_per_group), ["path", "block"]
    )
    previous_ends = F.slice(concat(array("end_before"), "ends"), 1, size("ends"))
    bounds = posexplode(
        arrays_zip(previous_ends.alias("previous"), col("ends").alias("end"))
    ).alias("index", "bounds")
    return scanned_blocks.select(
        "path", "file_tokens", "documents_before", bounds
    ).select(
        "path",
        (col("documents_before") + col("index")).alias("ordinal"),
        (col("bounds.previous") + 1).alias("start"),
        (col("bounds.end") - col("bounds.previous") - 1).alias("n_tokens"),
        (col("bounds.end") < col("file_tokens")).alias("terminated"),
    )


def _exclusive_prefix_scan(block_ends: DataFrame, blocks_per_group: int) -> DataFrame:
    """Return the number of documents that end before each block and the last such end offset (-1 if none)."""

    def scan_preceding(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix = struct(
            F.sum("documents").over(window).alias("documents"),
            F.max("end").over(window).alias("end"),
        )
        return df.select(*keys, order_col, prefix.alias(f"before_{order_col}"))

    block_stats = block_ends.select(
        "path",
        expr(f"block div {blocks_per_group}").alias("stretch"),
        "block",
        size("ends").alias("documents"),
        array_max("ends").alias("end"),
    )
    group_keys = ["path", "stretch"]
    group_stats = block_stats.groupBy(*group_keys).agg(
        F.sum("documents").alias("documents"), F.max("end").alias("end")
    )
    joined = scan_preceding(block_stats, group_keys, "block").join(
        scan_preceding(group_stats, ["path"], "stretch"), group_keys
    )
    return joined.select(
        "path",
        "block",
        (
            zeroifnull("before_stretch.documents")
            + zeroifnull("before_block.documents")
        ).alias("documents_before"),
        coalesce("before_block.end", "before_stretch.end", lit(-1)).alias("end_before"),
    )
