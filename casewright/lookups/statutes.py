"""Lookups against the statute book and the sentencing manual's statute index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

from casewright.functions.arrays import collect_ordered, paginate
from casewright.functions.text import (
    extract_or_null,
    concat_text,
    lookup_token,
    matches,
)
from casewright.lookups.answers import explode_hits
from casewright.operators.frames import union_by_name, with_columns_evaluated_once
from casewright.operators.keyed import first_per_key, lookup_join
from casewright.operators.matching import match_fragments

DEFAULT_STATUTE_ROWS = 50
# Match types between an index entry and a request, highest priority first.
MATCH_TIERS = ("exact", "parent", "contains", "all")
EXACT, PARENT, CONTAINS, ALL = range(len(MATCH_TIERS))

_TITLE_AND_SECTION_PATTERN = r"(?i)(\d+)\s*u\.?s\.?c\.?\s*§*\s*(\d+[a-z]*)"


def list_statute_chapters(calls: DataFrame, statute_chapters: DataFrame) -> DataFrame:
    """List the chapters of the edition's statute book, with their lookup ids."""
    hit = struct("chapter_id", "part_heading", "chapter_heading", "section_count")
    chapters_by_edition = statute_chapters.groupBy("edition").agg(
        collect_ordered(hit, "position").alias("chapters")
    )
    return explode_hits(
        lookup_join(calls, chapters_by_edition, ["edition"]), col("chapters")
    )


def open_statute(
    calls: DataFrame, statute_chapters: DataFrame, statute_sections: DataFrame
) -> DataFrame:
    """Look up a chapter or section by exact id; ``status`` is ``chapter``, ``section`` or ``not_found``."""
    sections = first_per_key(statute_sections, ["edition", "entry_id"], ["position"])
    entries = union_by_name(
        [
            statute_chapters.withColumns(
                {"argument": col("chapter_id"), "status": lit("chapter")}
            ),
            sections.withColumns(
                {"argument": col("entry_id"), "status": lit("section")}
            ),
        ]
    )
    return lookup_join(calls, entries, ["edition", "argument"]).select(
        "call_id",
        coalesce("status", lit("not_found")).alias("status"),
        "part_heading",
        "chapter_heading",
        "entry_ids",
        "section_heading",
        "text",
    )


def _citation_variants(citation: Column) -> Column:
    """Return a citation's lookup tokens from most to least specific, or a single empty token if it has none."""
    title, section = (
        extract_or_null(citation, _TITLE_AND_SECTION_PATTERN, group) for group in (1, 2)
    )
    variants = (
        citation,
        regexp_replace(citation, r"\([^)]*\)", ""),
        concat_text(title, "usc", section),
        section,
    )
    tokens = array_distinct(
        array_remove(array_compact(array(*map(lookup_token, variants))), "")
    )
    return when(lookup_token(citation) != "", tokens).otherwise(array(lit("")))


def _find_best_matches(variants: DataFrame, statute_index: DataFrame) -> DataFrame:
    """Return the best ``tier`` and its ``entries`` for each edition and requested ``variant`` that has a match."""
    variant, token = col("variant"), col("token")
    keyed_index = with_columns_evaluated_once(
        statute_index, token=lookup_token("statute_citation")
    )
    is_parent = token.startswith(variant) & ~substr(
        token, length(variant) + 1, lit(1)
    ).between("0", "9")
    tier = (
        when(variant == "", ALL)
        .when(token == variant, EXACT)
        .when(is_parent, PARENT)
        .otherwise(CONTAINS)
    )
    matches_by_tier = (
        match_fragments(
            keyed_index, variants, ["edition"], "token", "variant", anywhere=True
        )
        .groupBy("edition", "variant", tier.alias("tier"))
        .agg(
            collect_ordered(
                struct("statute_citation", "guideline_sections"), "position"
            ).alias("entries")
        )
    )
    return first_per_key(matches_by_tier, ["edition", "variant"], ["tier"])


def with_statute_matches(
    requests: DataFrame, statute_index: DataFrame, limit: Column | None = None
) -> DataFrame:
    """Add the best match ``tier`` and up to ``limit`` matching ``entries`` for each request's ``argument``.

    An entry matches a variant of the argument exactly, as a subdivision of it (parent), or by containing it.
    Substring matching is disabled for formal citations. Matches are ranked by tier, then by variant specificity.
    ``requests`` must not contain duplicate rows.
    """
    variants = requests.select(
        "*",
        posexplode(_citation_variants(col("argument"))).alias(
            "variant_rank", "variant"
        ),
    )
    is_allowed = (col("tier") != CONTAINS) | ~matches("argument", r"(?i)§|u\.?s\.?c")
    candidates = lookup_join(
        variants, _find_best_matches(variants, statute_index), ["edition", "variant"]
    ).withColumns(
        {
            "tier": when(is_allowed, col("tier")),
            "entries": when(is_allowed, paginate("entries", 0, limit)),
        }
    )
    best_matches = first_per_key(
        candidates, requests.columns, [asc_nulls_last("tier"), "variant_rank"]
    )
    return best_matches.select(
        *requests.columns,
        get(lit(list(MATCH_TIERS)), col("tier")).alias("tier"),
        "entries",
    )


def find_statute(calls: DataFrame, statute_index: DataFrame) -> DataFrame:
    """List a statute's index entries and applicable guideline sections, regardless of citation format."""
    limit = greatest(coalesce("max_rows", lit(DEFAULT_STATUTE_ROWS)), lit(1))

    def build_hit(entry: Column) -> Column:
        return struct(
            "tier",
            *(
                entry[name].alias(name)
                for name in ("statute_citation", "guideline_sections")
            ),
        )

    matched = with_statute_matches(
        calls.select("call_id", "edition", "argument", "max_rows"), statute_index, limit
    )
    return explode_hits(matched, transform("entries", build_hit))
