"""Lookups against the term index. Arguments have the form ``letter|title`` or ``letter|title_prefix``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    lower,
    split,
    struct,
    upper,
)

from casewright.functions.arrays import collect_ordered, paginate
from casewright.functions.text import (
    concat_text,
    label,
    matches,
    or_empty,
    trim_whitespace,
)
from casewright.lookups.answers import explode_hits, open_status, with_prefix_matches
from casewright.operators.keyed import first_per_key, lookup_join
from casewright.operators.outline import forward_fill_heading, running_window

DEFAULT_PAGE_ROWS = 500
MAX_CHILDREN = 40
MAX_MATCHES = 80


def _argument_part(index: int) -> Column:
    return get(split("argument", r"\|", 2), index)


def list_terms(calls: DataFrame, term_nodes: DataFrame) -> DataFrame:
    """Return a page of the main terms under a letter, filtered by case-insensitive title prefix."""
    letter = trim_whitespace(_argument_part(0))
    offset = coalesce("start_index", lit(0))
    limit = coalesce("max_rows", lit(DEFAULT_PAGE_ROWS))
    requests = calls.withColumns(
        {"letter": upper(letter), "prefix": or_empty(label(_argument_part(1)))}
    )
    main_terms = term_nodes.filter(col("depth") == 0).withColumn(
        "wording", lower(or_empty("title"))
    )
    entry_id = concat_text(col("letter"), "|", or_empty("title")).alias("entry_id")
    hit = struct(entry_id, "code", "see", "see_also", "child_count")
    matched = with_prefix_matches(requests, main_terms, ["edition", "letter"], hit)
    is_valid = matches(letter, r"^\p{L}\z") & (offset >= 0) & (limit >= 0)
    return explode_hits(matched, paginate("matches", offset, limit), is_valid)


def open_term(calls: DataFrame, term_nodes: DataFrame) -> DataFrame:
    """Look up a main term, with capped lists of its children and of descendants that have a code or cross-reference."""
    depth = col("depth")
    main_term = struct("position", "letter", "title", "code", "child_count")
    is_descendant_with_reference = (depth > 0) & coalesce(
        "code", "see", "see_also"
    ).isNotNull()
    match = struct("term_path", or_empty("code").alias("code"))
    subtrees = (
        term_nodes.withColumn(
            "main",
            forward_fill_heading(
                main_term, 0, running_window("edition", "position"), "depth"
            ),
        )
        .groupBy("edition", "main")
        .agg(
            F.slice(
                collect_ordered("title", "position", where=depth == 1), 1, MAX_CHILDREN
            ).alias("children"),
            F.slice(
                collect_ordered(match, "position", where=is_descendant_with_reference),
                1,
                MAX_MATCHES,
            ).alias("matches"),
        )
        .select("edition", "main.*", "children", "matches")
    )
    join_keys = ["edition", "letter", "title"]
    requests = calls.withColumns(
        {
            "letter": upper(trim_whitespace(_argument_part(0))),
            "title": _argument_part(1),
        }
    )
    return lookup_join(
        requests, first_per_key(subtrees, join_keys, ["position"]), join_keys
    ).select(
        "call_id",
        open_status(col("position"), col("title").isNotNull()),
        "code",
        "child_count",
        "children",
        (col("child_count") > MAX_CHILDREN).alias("children_truncated"),
        col("matches.term_path").alias("match_paths"),
        col("matches.code").alias("match_codes"),
        (array_size("matches") >= MAX_MATCHES).alias("matches_truncated"),
    )
