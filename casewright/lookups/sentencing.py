"""Lookups against the sentencing manual."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    replace,
    struct,
    substr,
    substring_index,
    upper,
    when,
)

from casewright.functions.arrays import empty_array, collect_ordered, let
from casewright.functions.text import (
    extract_or_null,
    concat_text,
    lookup_token,
    or_empty,
    slugify,
    trim_whitespace,
)
from casewright.lookups.answers import explode_hits, open_status, with_prefix_matches
from casewright.manuals.editions import edition_year
from casewright.operators.keyed import first_per_key, lookup_join
from casewright.plans.lineage import checkpoint_frame

# Columns that identify a section, and columns returned by a section lookup.
SECTION_IDENTIFIER_FIELDS = ("entry_id", "citation", "section_heading")
SECTION_FIELDS = (*SECTION_IDENTIFIER_FIELDS, "block_count", "text")
PREVIEW_CHARS = 4_000
CONTEXT_BEFORE, CONTEXT_AFTER = 80, 260

_CITATION_PATTERN = r"[0-9][A-Za-z][0-9A-Za-z]*\.[0-9A-Za-z]+(?:\([0-9A-Za-z]+\))*+"


def with_matched_section(
    df: DataFrame,
    sentencing_sections: DataFrame,
    identifier: Column,
    fields: Sequence[str] = SECTION_FIELDS,
) -> DataFrame:
    """Add a ``section`` struct with the ``fields`` of the edition's first matching section, or null if none matches.

    ``identifier`` is compared with each section's citation, heading and id after normalisation.
    """
    tokens = array_distinct(array(*map(lookup_token, SECTION_IDENTIFIER_FIELDS)))
    keyed_sections = sentencing_sections.withColumn("token", explode(tokens))
    join_keys = ["edition", "token"]
    sections = first_per_key(keyed_sections, join_keys, ["position"]).select(
        *join_keys, struct(*fields).alias("section")
    )
    return lookup_join(
        df.withColumn("token", lookup_token(identifier)), sections, join_keys
    ).drop("token")


def open_section(calls: DataFrame, sentencing_sections: DataFrame) -> DataFrame:
    """Look up a guideline section by citation, heading or id."""
    matched = with_matched_section(calls, sentencing_sections, col("argument"))
    return matched.select("call_id", open_status(col("section.citation")), "section.*")


def _subheading_id() -> Column:
    return concat_text(
        "ussg-subheading|", edition_year(), "|", slugify("section_prefix")
    )


def list_contents(calls: DataFrame, sentencing_contents: DataFrame) -> DataFrame:
    """List table of contents entries with their lookup ids, optionally filtered by the chapter id in ``argument``.

    Chapter rows also include ``part_count`` and ``subheading_count``.
    """
    kind = col("kind")
    is_chapter = col("kind") == "chapter"
    chapter_window = Window.partitionBy("edition", "chapter_heading")
    counts = {
        f"{name}_count": when(is_chapter, count_if(kind == name).over(chapter_window))
        for name in ("part", "subheading")
    }
    chapter_id = concat_text(
        "ussg-chapter|", edition_year(), "|", slugify("chapter_heading")
    )
    entry_id = (
        when(is_chapter, chapter_id).otherwise(_subheading_id()).alias("entry_id")
    )
    listings = (
        sentencing_contents.withColumns(counts)
        .withColumn("argument", explode(array(lit(""), chapter_id)))
        .groupBy("edition", "argument")
        .agg(
            collect_ordered(
                struct(entry_id, "kind", "heading", "chapter_title", *counts),
                "position",
            ).alias("entries")
        )
    )
    requests = calls.withColumn("argument", or_empty(trim_whitespace("argument")))
    return explode_hits(
        lookup_join(requests, listings, ["edition", "argument"]), col("entries")
    )


def open_subheading(
    calls: DataFrame, sentencing_contents: DataFrame, sentencing_sections: DataFrame
) -> DataFrame:
    """Look up a table of contents subheading and return the section citations that start with its prefix."""
    join_keys = ["edition", "token"]
    keyed_subheadings = sentencing_contents.dropna(subset="section_prefix").withColumns(
        {
            "token": lookup_token(_subheading_id()),
            "prefix": lookup_token("section_prefix"),
        }
    )
    sections = sentencing_sections.withColumn("wording", lookup_token("citation"))
    subheadings = checkpoint_frame(
        first_per_key(keyed_subheadings, join_keys, ["position"])
    )
    matched = with_prefix_matches(subheadings, sections, ["edition"], col("citation"))
    subheading_citations = matched.withColumn(
        "citations", coalesce("matches", empty_array())
    )
    return lookup_join(
        calls.withColumn("token", lookup_token("argument")),
        subheading_citations,
        join_keys,
    ).select(
        "call_id",
        open_status(col("section_prefix")),
        "chapter_heading",
        "part_heading",
        "heading",
        "section_prefix",
        array_size("citations").alias("section_count"),
        "citations",
    )


def _extract_excerpt(text: Column, citations: Sequence[Column]) -> Column:
    """Extract the text around the first of ``citations`` that matches, falling back to the start of the text.

    Matching is case-insensitive and prefers an occurrence prefixed with a section sign.
    """

    def find_citation_position(search_text: Column) -> Column:
        variants = [
            concat_text(sign, lower(citation))
            for citation in citations
            for sign in ("§", "")
        ]
        return get(
            array_remove(
                array(*(F.position(variant, search_text) for variant in variants)), 0
            ),
            0,
        )

    def extract_context(position: Column) -> Column:
        start = greatest(position - CONTEXT_BEFORE, lit(1))
        return trim_whitespace(substr(text, start, position + CONTEXT_AFTER - start))

    # The dotted capital I is the only letter that gets longer when lowercased, which would shift all later offsets.
    lowercase_text = lower(replace(text, lit("İ"), lit("I")))
    return coalesce(
        let(let(lowercase_text, find_citation_position), extract_context),
        text.substr(1, CONTEXT_AFTER),
    )


def cite(calls: DataFrame, sentencing_sections: DataFrame) -> DataFrame:
    """Extract a guideline citation from free text and look up its section, with an excerpt if a subsection is cited."""
    requested_citation = col("requested_citation")
    section_citation = col("section_citation")
    text = col("section.text")
    requests = calls.withColumn(
        "requested_citation", upper(extract_or_null("argument", _CITATION_PATTERN, 0))
    )
    requests = requests.withColumn(
        "section_citation", substring_index(requested_citation, "(", 1)
    )
    return with_matched_section(
        requests, sentencing_sections, section_citation, ["section_heading", "text"]
    ).select(
        "call_id",
        when(requested_citation.isNull(), "unsupported_query")
        .otherwise(open_status(text))
        .alias("status"),
        requested_citation,
        section_citation,
        col("section.section_heading").alias("title"),
        length(text).alias("text_length"),
        text.substr(1, PREVIEW_CHARS).alias("preview"),
        when(
            requested_citation != section_citation,
            _extract_excerpt(text, [requested_citation, section_citation]),
        ).alias("subsection_context"),
    )
