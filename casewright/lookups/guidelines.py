"""Lookups against the coding guidelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    struct,
    upper,
    when,
)

from casewright.functions.arrays import paginate
from casewright.functions.text import label, or_empty, normalise_quotes, trim_whitespace
from casewright.lookups.answers import explode_hits, with_prefix_matches
from casewright.operators.keyed import first_per_key, lookup_join


def list_guidelines(calls: DataFrame, coding_contents: DataFrame) -> DataFrame:
    """List table of contents entries whose title starts with the argument, ignoring case, quote style and spacing."""
    prefix = label(
        regexp_replace(normalise_quotes(or_empty("argument")), r"[ \t\r\n]+", " ")
    )
    entries = coding_contents.withColumn("wording", lower("title"))
    hit = struct("section_id", "title", "level")
    results = with_prefix_matches(
        calls.withColumn("prefix", prefix), entries, ["edition"], hit
    )
    return explode_hits(
        results,
        paginate("matches", 0, col("max_rows")),
        coalesce("max_rows", lit(0)) >= 0,
    )


def open_guideline(calls: DataFrame, coding_slices: DataFrame) -> DataFrame:
    """Look up a section by id or dotted alias. The status is ``unlocated`` if its title is not found in the body."""
    sections = coding_slices.withColumn(
        "name", explode(array("section_id", "alias"))
    ).filter(col("name") != "")
    argument = trim_whitespace("argument")
    # Ids contain "|" and aliases never do, so the pipe character distinguishes the two.
    name = when(argument.contains("|"), argument).otherwise(
        rtrim(replace(upper(argument), lit(" ")), lit("."))
    )
    join_keys = ["edition", "name"]
    status = (
        when(col("position").isNull(), "not_found")
        .when(col("text").isNull(), "unlocated")
        .otherwise("ok")
    )
    return lookup_join(
        calls.withColumn("name", name),
        first_per_key(sections, join_keys, ["position"]),
        join_keys,
    ).select(
        "call_id",
        status.alias("status"),
        "section_id",
        "title",
        "page_start",
        "page_end",
        "text",
    )
