"""Exact row numbering for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from casewright.functions import ColumnOrName
from casewright.plans.lineage import checkpoint_frame

SLICE_ID_COLUMN = "_slice"
SLICE_ROW_COLUMN = "_slice_row"
MAX_TOP_N_LIMIT = 2_000


def range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df`` into sorted slices of similar size, one per partition.

    ``SLICE_ID_COLUMN`` holds the partition id and ``SLICE_ROW_COLUMN`` is consecutive within each partition. Range
    boundaries are randomly sampled, so the result is checkpointed to keep them stable across readers and task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint_frame(
        sorted_df.withColumns(
            {
                SLICE_ID_COLUMN: spark_partition_id(),
                SLICE_ROW_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    position_col: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per key in ``position_col``, and the key's row count in the column ``total`` if given.

    Unlike ``row_number`` over a window, this spreads a large group (or, without keys, the whole DataFrame) over many
    partitions. Only one count per partition and key is aggregated to compute each partition's starting offset.
    """
    group_key = struct(*keys) if keys else lit(0)
    partitioned = range_partition(
        df.withColumn("_group", group_key), [*keys, *order_by]
    )
    partition_stats = partitioned.groupBy("_group", SLICE_ID_COLUMN).agg(
        count("*").alias("size"), F.min(SLICE_ROW_COLUMN).alias("first_row")
    )
    group_window = Window.partitionBy("_group")
    preceding_count = F.sum("size").over(group_window.orderBy(SLICE_ID_COLUMN)) - col(
        "size"
    )
    total_cols = [F.sum("size").over(group_window).alias(total)] if total else []
    offsets = partition_stats.select(
        "_group",
        SLICE_ID_COLUMN,
        (preceding_count + 1 - col("first_row")).alias("_shift"),
        *total_cols,
    )
    return (
        partitioned.join(offsets, ["_group", SLICE_ID_COLUMN])
        .withColumn(position_col, col(SLICE_ROW_COLUMN) + col("_shift"))
        .drop("_group", "_shift", SLICE_ID_COLUMN, SLICE_ROW_COLUMN)
    )


def top_n_with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of the whole DataFrame in the given order, numbered from 1.

    Up to ``MAX_TOP_N_LIMIT`` rows, each task keeps its local top rows and one task merges them. Larger limits number
    all rows across range partitions, so that no single task holds the whole result.
    """
    if limit < 1:
        raise ValueError("A limit must be at least 1.")
    if limit <= MAX_TOP_N_LIMIT:
        return (
            df.orderBy(*order_by)
            .limit(limit)
            .withColumn(position_col, row_number().over(Window.orderBy(*order_by)))
        )
    top_rows = with_row_number(df, [], order_by, position_col).filter(
        col(position_col) <= limit
    )
    return top_rows.withColumn(position_col, col(position_col).cast("int"))


def apply_ordered_limit(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows in the given order, or all rows if ``limit`` is None."""
    return (
        df
        if limit is None
        else top_n_with_row_number(df, order_by, limit, "_position").drop("_position")
    )
