"""Helpers for merging overlapping spans in a document. A span is a struct of ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    concat,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def covered_positions(spans: Column) -> Column:
    """Return the sorted, distinct positions covered by any of the spans."""
    positions = transform(spans, lambda span: sequence(span.start, span.end - 1))
    return sort_array(array_distinct(flatten(positions)))


def positions_to_spans(positions_col: str) -> Column:
    """Merge the sorted positions in ``positions_col`` into the fewest spans that cover exactly those positions."""
    firsts = F.filter(
        positions_col,
        lambda pos, index: ~get(positions_col, index - 1).eqNullSafe(pos - 1),
    )
    lasts = F.filter(
        positions_col,
        lambda pos, index: ~get(positions_col, index + 1).eqNullSafe(pos + 1),
    )
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def coverage_mask(spans_col: str) -> Column:
    """Return a boolean mask of the positions covered by the merged spans in ``spans_col``, up to the last span's end."""

    def build_span_mask(span: Column, index: Column) -> Column:
        gap = span.start - zeroifnull(get(spans_col, index - 1).end)
        return concat(
            array_repeat(lit(False), gap),
            array_repeat(lit(True), span.end - span.start),
        )

    return flatten(transform(spans_col, build_span_mask))


def total_length(spans: Column | str) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda total, span: total + span.end - span.start
    )
