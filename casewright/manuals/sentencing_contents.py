"""Parse the sentencing manual's table of contents (TOC) and statute index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    exists,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    upper,
    when,
)

from casewright.functions.arrays import count_leading_true, let
from casewright.functions.text import (
    empty_as_null,
    extract_or_null,
    concat_text,
    matches,
    split_lines,
)
from casewright.manuals.editions import edition_row_number
from casewright.manuals.pages import heading_level, explode_page_lines
from casewright.manuals.sentencing import (
    GUIDELINE_MENTION_PATTERN,
    PART_WITH_DASH_PATTERN,
)
from casewright.operators.outline import (
    group_lines_by_heading,
    forward_fill_heading,
    running_window,
)

CONTENTS_TITLE = "TABLE OF CONTENTS"
APPENDIX_TITLE = "APPENDIX A"
BACK_INDEX_TITLE = "INDEX TO GUIDELINES MANUAL"

CHAPTER, PART, SUBHEADING = 1, 2, 3
# Prefix pattern for each TOC entry type, top level first. The capture group is the entry's number or letter.
ENTRY_PATTERNS = {
    "chapter": r"(?i:CHAPTER\s+([A-Z0-9]+))$",
    "part": PART_WITH_DASH_PATTERN,
    "subheading": r"(\d+)\.(?:\s|$)",
}
# Chapter numbers that the manual spells out.
NUMBER_WORDS = (
    "ONE",
    "TWO",
    "THREE",
    "FOUR",
    "FIVE",
    "SIX",
    "SEVEN",
    "EIGHT",
    "NINE",
    "TEN",
)

_PAGE_NUMBER_PATTERN = r"^(?:[.|]*\d+|[IVXLCDMivxlcdm]+)$"
_BODY_LINE_PATTERN = r"^(?:§|Ch\.\s*\d)"
_STATUTE_LINE_PATTERN = r"^\d+\s+U\.S\.C\.\s+§{1,2}\s+."


def _cumulative_any(condition: Column, include_current: bool = True) -> Column:
    """Return whether the condition holds on any page of the edition up to the current page."""
    return (
        count_if(condition).over(
            running_window("edition", "page_number", include_current)
        )
        > 0
    )


def _drop_pages_before_phrase(pages: DataFrame, phrase: str) -> DataFrame:
    return pages.withColumn(
        "begun", _cumulative_any(col("text").contains(phrase))
    ).filter("begun")


def _join_heading_lines(lines: Column) -> Column:
    """Concatenate TOC lines into one heading, stripping dot leaders and page numbers."""

    def strip_page_reference(line: Column) -> Column:
        return when(matches(line, r"^\d+\.$"), line).otherwise(
            regexp_replace(line, r"(?U)[. ]*\d*$", "")
        )

    return array_join(array_remove(transform(lines, strip_page_reference), ""), " ")


def _parse_toc_entries(pages: DataFrame) -> DataFrame:
    """Return each TOC line that matches an entry pattern, with its full ``heading`` and ``label``."""
    toc_pages = (
        _drop_pages_before_phrase(pages, CONTENTS_TITLE)
        .withColumn(
            "ended",
            _cumulative_any(
                exists(
                    split_lines("text"), lambda line: matches(line, _BODY_LINE_PATTERN)
                )
            ),
        )
        .filter("not ended")
    )
    lines = explode_page_lines(toc_pages).withColumn(
        "level", heading_level(col("line"), tuple(ENTRY_PATTERNS.values()))
    )
    is_chapter = col("level") == CHAPTER

    def is_continuation(line: Column, index: Column) -> Column:
        is_title_start = is_chapter & (index == 0)
        is_boilerplate = (line["line"] == CONTENTS_TITLE) | matches(
            line["line"], _PAGE_NUMBER_PATTERN
        )
        return (line["page_number"] == col("page_number")) & (
            is_title_start | ~is_boilerplate
        )

    continuation_lines = col("rest")
    return (
        group_lines_by_heading(lines, "edition")
        .withColumn(
            "rest",
            F.slice(
                "body.line", 1, count_leading_true(transform("body", is_continuation))
            ),
        )
        .select(
            "edition",
            "place",
            "level",
            when(is_chapter, col("line"))
            .otherwise(_join_heading_lines(concat(array("line"), continuation_lines)))
            .alias("heading"),
            when(
                is_chapter, empty_as_null(_join_heading_lines(continuation_lines))
            ).alias("chapter_title"),
            upper(
                coalesce(
                    *(
                        extract_or_null("line", f"^{pattern}")
                        for pattern in ENTRY_PATTERNS.values()
                    )
                )
            ).alias("label"),
        )
    )


def contents_tree(pages: DataFrame) -> DataFrame:
    """Return the chapters, parts and subheadings in each edition's TOC, with their ancestor headings.

    A subheading's ``section_prefix``, such as "2A1.", is the citation prefix shared by its guideline sections.
    """
    level, label = col("level"), col("label")
    window = running_window("edition", "place")

    def get_parent_value(col_name: str) -> Column:
        return when(
            level == PART, forward_fill_heading(col_name, CHAPTER, window)
        ).when(level == SUBHEADING, forward_fill_heading(col_name, PART, window))

    number_from_word = nullif(
        array_position(lit(list(NUMBER_WORDS)), label), lit(0)
    ).cast("string")
    chapter_number = forward_fill_heading(
        coalesce(number_from_word, extract_or_null(label, r"^\d+$", 0)), CHAPTER, window
    )
    in_chapter = forward_fill_heading("place", CHAPTER, window).isNotNull()
    return (
        _parse_toc_entries(pages)
        .withColumn(
            "nested",
            in_chapter
            & (
                (level < SUBHEADING)
                | forward_fill_heading("place", PART, window).isNotNull()
            ),
        )
        .filter("nested")
        .withColumn("position", edition_row_number("place"))
        .select(
            "edition",
            "position",
            get_parent_value("position").alias("parent_position"),
            element_at(lit(list(ENTRY_PATTERNS)), level).alias("kind"),
            "heading",
            "chapter_title",
            when(
                level == SUBHEADING,
                concat_text(
                    chapter_number,
                    forward_fill_heading(label, PART, window),
                    label,
                    ".",
                ),
            ).alias("section_prefix"),
            forward_fill_heading("heading", CHAPTER, window).alias("chapter_heading"),
            forward_fill_heading("heading", PART, window).alias("part_heading"),
        )
    )


def _parse_statute_entries() -> Column:
    """Pair each statute line on a page with the guidelines on the next line that cites any."""

    def parse_line(line: Column) -> Column:
        is_statute = matches(line, _STATUTE_LINE_PATTERN)
        citations = array_distinct(
            regexp_extract_all(line, lit(GUIDELINE_MENTION_PATTERN), 0)
        )
        return when(
            is_statute
            | line.rlike(GUIDELINE_MENTION_PATTERN)
            | line.isin(APPENDIX_TITLE, BACK_INDEX_TITLE),
            struct(
                when(is_statute, line).alias("statute"),
                when(~is_statute, citations).alias("cited"),
            ),
        )

    def attach_next_citations(lines: Column) -> Column:
        return transform(
            lines,
            lambda line, index: line.withField("cited", get(lines, index + 1)["cited"]),
        )

    pairs = let(
        array_compact(transform(split_lines("text"), parse_line)), attach_next_citations
    )
    return F.filter(
        pairs,
        lambda pair: pair["statute"].isNotNull() & (array_size(pair["cited"]) > 0),
    )


def statute_index(pages: DataFrame) -> DataFrame:
    """Parse the appendix into deduplicated pairs of ``statute_citation`` and applicable ``guideline_sections``."""
    at_back_index = col("text").contains(BACK_INDEX_TITLE) & col("after_entries")
    return (
        _drop_pages_before_phrase(pages, APPENDIX_TITLE)
        .withColumn("entries", _parse_statute_entries())
        .withColumn(
            "after_entries", _cumulative_any(size("entries") > 0, include_current=False)
        )
        .withColumn("ended", _cumulative_any(at_back_index))
        .filter("not ended")
        .select("edition", "page_number", posexplode("entries").alias("index", "entry"))
        .groupBy("edition", "entry")
        .agg(F.min(struct("page_number", "index")).alias("place"))
        .select(
            "edition",
            edition_row_number("place").alias("position"),
            col("entry.statute").alias("statute_citation"),
            col("entry.cited").alias("guideline_sections"),
        )
    )
