"""Window operations on the headings within a document.

The windows here are partitioned by document. Each document is read as a single value in a single row, so a window
partition is never larger than what a task has already held, and consecutive steps share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, struct, when

from casewright.functions import ColumnOrName
from casewright.functions.arrays import as_column, collect_ordered


def running_window(
    document_col: str, order_by: ColumnOrName, include_current: bool = True
) -> WindowSpec:
    """Return a window from the start of a document to the current row (the previous row if not ``include_current``)."""
    frame_end = Window.currentRow if include_current else -1
    return (
        Window.partitionBy(document_col)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def forward_fill_heading(
    value: ColumnOrName, level: int, window: WindowSpec, level_col: str = "level"
) -> Column:
    """Forward-fill ``value`` from the latest heading at ``level``; a higher heading (smaller level) resets it to null."""
    row_level = col(level_col)
    heading_update = when(
        row_level <= level,
        struct(when(row_level == level, as_column(value)).alias("value")),
    )
    return last(heading_update, ignorenulls=True).over(window)["value"]


def group_lines_by_heading(lines: DataFrame, document_col: str) -> DataFrame:
    """Return one row per heading, with the lines up to the next heading as its ``body``.

    ``lines`` has ``place`` (the reading order), ``page_number``, ``line`` and ``level``, which is null except on
    headings. Body lines keep their ``page_number`` and ``line``. Lines before the first heading are dropped.
    """
    is_heading = col("level").isNotNull()
    return (
        lines.withColumn(
            "block",
            F.max(when(is_heading, col("place"))).over(
                running_window(document_col, "place")
            ),
        )
        .filter(col("block").isNotNull())
        .groupBy(document_col, "block")
        .agg(
            F.min("page_number").alias("page_number"),
            F.max("level").alias("level"),
            F.max(when(is_heading, col("line"))).alias("line"),
            collect_ordered(
                struct("page_number", "line"), "place", where=~is_heading
            ).alias("body"),
        )
        .withColumnRenamed("block", "place")
    )
