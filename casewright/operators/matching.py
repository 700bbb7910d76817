"""Prefix and substring matching implemented as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    sequence,
    transform,
)

from casewright.operators.keyed import lookup_join


def match_fragments(
    entries: DataFrame,
    queries: DataFrame,
    scope_cols: Sequence[str],
    text_col: str,
    fragment_col: str,
    anywhere: bool = False,
) -> DataFrame:
    """Return one row per entry and distinct query fragment that is a prefix of its text (a substring if ``anywhere``).

    Only queries with the same ``scope_cols`` values can match. To avoid pairwise comparison, each entry is exploded
    into fragments of the queried lengths, which are then equi-joined. The cost grows with the number of entries
    plus queries, not with their product.
    """
    query_fragments = (
        queries.filter(col(fragment_col).isNotNull())
        .select(*scope_cols, fragment_col)
        .distinct()
    )
    lengths = query_fragments.groupBy(*scope_cols).agg(
        collect_set(F.length(fragment_col)).alias("_lengths")
    )
    text = col(text_col)

    def extract_fragments(length: Column) -> Column:
        starts = (
            sequence(lit(1), F.length(text) - length + 1) if anywhere else array(lit(1))
        )
        return array_distinct(
            transform(starts, lambda start: text.substr(start, length))
        )

    valid_lengths = F.filter("_lengths", lambda length: length <= F.length(text))
    fragments = explode(flatten(transform(valid_lengths, extract_fragments)))
    candidates = (
        lookup_join(entries, lengths, scope_cols, "inner")
        .withColumn(fragment_col, fragments)
        .drop("_lengths")
    )
    return lookup_join(
        candidates, query_fragments, [*scope_cols, fragment_col], "left_semi"
    )
