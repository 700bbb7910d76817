"""Lookups against the tabular code list."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    coalesce,
    col,
    exists,
    explode,
    get,
    inline,
    least,
    left,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from casewright.functions.arrays import empty_array, collect_ordered, paginate
from casewright.functions.codes import normalise_code
from casewright.functions.text import (
    empty_as_null,
    has_text,
    concat_text,
    or_empty,
    trim_whitespace,
)
from casewright.lookups.answers import explode_hits, open_status
from casewright.manuals.code_tree import CHAPTER_DEPTH, SECTION_DEPTH, TOP_CODE_DEPTH
from casewright.operators.keyed import first_per_key, lookup_join
from casewright.operators.outline import forward_fill_heading, running_window

STEM_CHARS = 5
MAX_SUGGESTIONS = 10


def _code_initial(code: Column) -> Column:
    return substring(normalise_code(code), 1, 1)


def list_chapters(calls: DataFrame, code_nodes: DataFrame) -> DataFrame:
    """List all chapters, or those whose number equals the argument or whose code ranges cover its first character."""
    spans = transform(
        "ranges",
        lambda ref: array(
            empty_as_null(_code_initial(ref["first"])), _code_initial(ref["last"])
        ),
    )
    covered_initials = F.filter(
        lit(list(string.digits + string.ascii_uppercase)),
        lambda initial: exists("spans", lambda span: initial.between(span[0], span[1])),
    )
    bounds = [
        empty_as_null(try_element_at("ranges", lit(index))[field])
        for index, field in ((1, "first"), (-1, "last"))
    ]
    hit = struct(
        col("code").alias("chapter_id"),
        "description",
        concat_text(bounds[0], "-", bounds[1]).alias("code_range"),
        size("ranges").alias("section_count"),
    )
    # Index each chapter by every initial that can match it. The empty initial means no filter.
    chapters_by_initial = (
        code_nodes.filter(col("depth") == CHAPTER_DEPTH)
        .withColumn("spans", spans)
        .withColumn("covered", array_append(covered_initials, ""))
        .withColumn(
            "initial",
            explode(array_union("covered", array(_code_initial(col("code"))))),
        )
        .withColumn("covers", array_contains("covered", col("initial")))
        .groupBy("edition", "initial")
        .agg(
            collect_ordered(struct("covers", hit.alias("hit")), "position").alias(
                "offers"
            )
        )
    )
    query_code = col("wanted")
    queries = calls.withColumn(
        "wanted", or_empty(normalise_code("argument"))
    ).withColumn("initial", _code_initial(query_code))
    matches = F.filter(
        "offers",
        lambda candidate: candidate["covers"]
        | (upper(candidate["hit"]["chapter_id"]) == query_code),
    )
    return explode_hits(
        lookup_join(queries, chapters_by_initial, ["edition", "initial"]),
        matches["hit"],
    )


def open_group(calls: DataFrame, code_nodes: DataFrame) -> DataFrame:
    """Look up a chapter and its blocks (``tool`` open_chapter), or a block and its top-level codes (open_block)."""
    join_keys = ["edition", "kind", "code"]
    is_chapter = col("kind") == "chapter"
    group = struct(
        when(is_chapter, col("code"))
        .otherwise(get("ancestors", CHAPTER_DEPTH))
        .alias("chapter_id"),
        "description",
        "notes",
        when(is_chapter, col("ranges.id"))
        .otherwise(col("children.label"))
        .alias("members"),
        when(~is_chapter, col("children.child_count")).alias("member_child_counts"),
    )
    groups = code_nodes.filter(col("depth") <= SECTION_DEPTH).select(
        *join_keys, "position", group.alias("group")
    )
    kind = when(col("tool") == "open_chapter", "chapter").otherwise("section")
    queries = calls.withColumns(
        {"kind": kind, "code": empty_as_null(trim_whitespace("argument"))}
    )
    results = lookup_join(
        queries, first_per_key(groups, join_keys, ["position"]), join_keys
    )
    return results.select(
        "call_id", open_status(col("position"), has_text("argument")), "group.*"
    )


def _build_code_prefix_index(code_nodes: DataFrame) -> DataFrame:
    """Map each code prefix of up to ``STEM_CHARS`` characters to its first matching codes and its ``entries``."""
    window = running_window("edition", "position")
    entry = struct(
        normalise_code("code").alias("reduced"),
        "code",
        "description",
        paginate("ancestors", TOP_CODE_DEPTH).alias("ancestor_codes"),
        col("children.label").alias("child_codes"),
        forward_fill_heading("notes", CHAPTER_DEPTH, window, "depth").alias(
            "chapter_notes"
        ),
        forward_fill_heading("notes", SECTION_DEPTH, window, "depth").alias(
            "section_notes"
        ),
        col("notes").alias("entry_notes"),
    )
    # A code is suggested for each of its prefixes, but the large entry struct is stored only under the longest one.
    max_prefix_length = least(F.length("entry.reduced"), lit(STEM_CHARS))

    def build_prefix_row(length: Column) -> Column:
        prefix = left("entry.reduced", length)
        return struct(
            prefix.alias("stem"),
            when(length == max_prefix_length, col("entry")).alias("entry"),
        )

    return (
        code_nodes.withColumn("entry", entry)
        .filter(col("depth") >= TOP_CODE_DEPTH)
        .select(
            "edition",
            "position",
            "code",
            inline(transform(sequence(lit(1), max_prefix_length), build_prefix_row)),
        )
        .groupBy("edition", "stem")
        .agg(
            F.slice(collect_ordered("code", "position"), 1, MAX_SUGGESTIONS).alias(
                "suggestions"
            ),
            collect_ordered("entry", "position", where=col("entry").isNotNull()).alias(
                "entries"
            ),
        )
    )


def open_code(calls: DataFrame, code_nodes: DataFrame) -> DataFrame:
    """Look up a normalised code with its ancestors, children and inherited notes; suggest similar codes on a miss."""
    query_code = col("wanted")
    entry = col("entry")
    queries = calls.withColumn(
        "wanted", empty_as_null(normalise_code("argument"))
    ).withColumn("stem", substring(query_code, 1, STEM_CHARS))
    suggestions = when(
        query_code.isNotNull() & entry.isNull(), coalesce("suggestions", empty_array())
    )
    return (
        lookup_join(queries, _build_code_prefix_index(code_nodes), ["edition", "stem"])
        .withColumn(
            "entry",
            get(
                F.filter(
                    "entries", lambda candidate: candidate["reduced"] == query_code
                ),
                0,
            ),
        )
        .select(
            "call_id",
            open_status(entry, query_code.isNotNull()),
            "entry.*",
            suggestions.alias("suggestions"),
        )
        .drop("reduced")
    )
