"""Shared helpers for building lookup results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, when

from casewright.functions.arrays import collect_ordered
from casewright.operators.keyed import lookup_join
from casewright.operators.matching import match_fragments


def open_status(match: Column, is_valid: Column | None = None) -> Column:
    """Return the ``status`` of an open call: ``invalid``, ``ok`` if ``match`` is not null, or ``not_found``."""
    status = when(match.isNotNull(), "ok").otherwise("not_found")
    return (
        status if is_valid is None else when(is_valid, status).otherwise("invalid")
    ).alias("status")


def explode_hits(
    results: DataFrame, hits: Column, is_valid: Column | None = None
) -> DataFrame:
    """Explode ``hits`` into rows numbered from 1 in ``hit``. A call with no hits gets a single row with hit 0.

    If ``is_valid`` is provided, the output also has a ``status`` column: ``ok``, ``empty`` or ``invalid``.
    """
    valid = lit(True) if is_valid is None else is_valid
    exploded = results.select(
        "call_id",
        valid.alias("valid"),
        posexplode_outer(when(valid, hits)).alias("index", "entry"),
    )
    status = (
        when(col("index").isNotNull(), "ok")
        .when(col("valid"), "empty")
        .otherwise("invalid")
    )
    numbered_hits = exploded.select(
        "call_id",
        coalesce(col("index") + 1, lit(0)).alias("hit"),
        status.alias("status"),
        "entry.*",
    )
    return numbered_hits.drop("status") if is_valid is None else numbered_hits


def with_prefix_matches(
    queries: DataFrame, entries: DataFrame, join_keys: Sequence[str], hit: Column
) -> DataFrame:
    """Add ``matches``, the ordered ``hit`` values of entries whose ``wording`` starts with the query's ``prefix``."""
    matched = match_fragments(entries, queries, join_keys, "wording", "prefix")
    matches = matched.groupBy(*join_keys, "prefix").agg(
        collect_ordered(hit, "position").alias("matches")
    )
    return lookup_join(queries, matches, [*join_keys, "prefix"])
