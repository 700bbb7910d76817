"""Parse the body of the sentencing manual into a guideline section catalogue and search chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    last,
    lit,
    rtrim,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from casewright.functions.arrays import collect_ordered, count_leading_true, paginate
from casewright.functions.chunks import MAX_CHUNK_CHARS
from casewright.functions.text import (
    empty_as_null,
    extract_or_null,
    concat_text,
    matches,
    slugify,
    split_lines,
)
from casewright.manuals.chunking import PATH_SEPARATOR, piecewise_chunks, prepend_header
from casewright.manuals.editions import edition_year, edition_row_number
from casewright.manuals.pages import heading_level, explode_page_lines
from casewright.operators.outline import (
    group_lines_by_heading,
    forward_fill_heading,
    running_window,
)

CHAPTER, PART, SECTION, SUBSECTION = 1, 2, 3, 4

# Headings used in a section's commentary.
SUBSECTION_NAMES = (
    "commentary",
    "application note",
    "application notes",
    "background",
    "introductory commentary",
    "historical note",
    "statutory provisions",
)
# Matches an inline citation of a guideline section.
GUIDELINE_MENTION_PATTERN = r"(?U)\b\d[A-Z]\d+\.\d+\b"

_CHAPTER_PATTERN = r"(?:CHAPTER|Chapter)\s+[A-Z0-9]+"
_PART_PATTERN = r"(?:PART|Part)\s+([A-Z0-9]+)"
_CITATION_PATTERN = r"§\s*[0-9A-Z][A-Z0-9.-]*+"
_SUBSECTION_PATTERN = f"(?i:{'|'.join(SUBSECTION_NAMES)})$"
PART_WITH_DASH_PATTERN = rf"{_PART_PATTERN}\s*[-—]"

# Chunks start at any heading-like line. The catalogue patterns are stricter, so a sentence that happens to
# begin with a citation or the word "Part" does not start a new section.
_CHUNK_HEADING_PATTERNS = (
    _CHAPTER_PATTERN,
    _PART_PATTERN,
    _CITATION_PATTERN,
    _SUBSECTION_PATTERN,
)
_CATALOGUE_HEADING_PATTERNS = (
    _CHAPTER_PATTERN,
    PART_WITH_DASH_PATTERN,
    rf"{_CITATION_PATTERN}\s*(?:$|[A-Z\[])",
    _SUBSECTION_PATTERN,
)


def manual_chunks(pages: DataFrame, max_chars: int = MAX_CHUNK_CHARS) -> DataFrame:
    """Build search chunks from each non-empty section or commentary block, prefixed with its headings."""
    lines = explode_page_lines(
        pages, array_remove(split_lines("text"), substring_index("edition", "/", -1))
    )
    heading_cols = ("Chapter", "Part", "Section", "Subsection")
    window = running_window("edition", "place")
    blocks = (
        group_lines_by_heading(
            lines.withColumn(
                "level", heading_level(col("line"), _CHUNK_HEADING_PATTERNS)
            ),
            "edition",
        )
        .withColumns(
            {
                name: forward_fill_heading("line", level, window)
                for level, name in enumerate(heading_cols, 1)
            }
        )
        .filter(col("Section").isNotNull() & (size("body") > 0))
    )
    title = concat_text("USSG Guidelines Manual (", edition_year(), ")")
    headings = {"Document": title, **{name: col(name) for name in heading_cols}}
    chunk_inputs = blocks.select(
        "edition",
        edition_row_number("place").alias("position"),
        edition_year().alias("source_year"),
        title.alias("document_title"),
        coalesce("Subsection", "Section").alias("chunk_title"),
        concat_ws(PATH_SEPARATOR, *heading_cols).alias("semantic_path"),
        extract_or_null("Section", f"^{_CITATION_PATTERN}", 0).alias("citation"),
        concat_text(col("edition"), "/sentencing.pdf").alias("source_path"),
        prepend_header(col("body.line"), headings).alias("text"),
    )
    return piecewise_chunks(chunk_inputs, "ussg", max_chars)


def _extract_content_lines(pages: DataFrame) -> DataFrame:
    """Return lines with their heading ``level``, dropping page numbers, footers, OCR artefacts and running headers."""
    footer = concat_text("Guidelines Manual (November 1, ", edition_year(), ")")
    content_lines = F.filter(
        split_lines("text"),
        lambda line: ~line.eqNullSafe(footer) & ~matches(line, r"^(?:\d+|[=|*])$"),
    )
    level = col("level")
    last_major_level = last(when(level <= SECTION, level), ignorenulls=True)
    is_running_header = (
        col("in_section")
        & (col("line_index") == 0)
        & matches("line", f"^{_CITATION_PATTERN}$")
    )
    return (
        explode_page_lines(pages, content_lines)
        .withColumn("level", heading_level(col("line"), _CATALOGUE_HEADING_PATTERNS))
        .withColumn(
            "in_section",
            last_major_level.over(running_window("edition", "place", False)).eqNullSafe(
                SECTION
            ),
        )
        .filter(~is_running_header)
    )


def guideline_catalogue(pages: DataFrame) -> DataFrame:
    """Return one row per edition and guideline section, concatenating all text blocks that share its citation."""

    def is_title_continuation(line: Column) -> Column:
        return (line["page_number"] == col("page_number")) & ~line["line"].rlike(
            r"^\([A-Za-z]\)"
        )

    level = col("level")
    window = running_window("edition", "place")
    wrapped_line_count = when(
        level == SECTION, count_leading_true(transform("body", is_title_continuation))
    ).otherwise(0)
    citation = rtrim(extract_or_null("line", f"^{_CITATION_PATTERN}", 0), lit("."))
    title = concat_ws(
        " ",
        extract_or_null("line", rf"(?s)^{_CITATION_PATTERN}\s*(.*)"),
        F.slice("body.line", 1, col("wrapped")),
    )
    blocks = (
        group_lines_by_heading(_extract_content_lines(pages), "edition")
        .withColumns({"wrapped": wrapped_line_count, "citation": citation})
        .select(
            "edition",
            "place",
            forward_fill_heading("citation", SECTION, window).alias("citation"),
            forward_fill_heading("line", CHAPTER, window).alias("chapter_heading"),
            forward_fill_heading("line", PART, window).alias("part_heading"),
            forward_fill_heading(
                concat_ws(". ", "citation", empty_as_null(title)), SECTION, window
            ).alias("section_heading"),
            when(level == SUBSECTION, col("line")).alias("subsection"),
            paginate("body.line", col("wrapped")).alias("lines"),
        )
        .filter(col("citation").isNotNull() & (size("lines") > 0))
    )
    heading_cols = ["chapter_heading", "part_heading", "section_heading"]
    sections = blocks.groupBy("edition", "citation").agg(
        F.min(struct("place", *heading_cols)).alias("first"),
        collect_ordered(concat_ws("\n", "subsection", "lines"), "place").alias(
            "blocks"
        ),
    )
    return sections.select(
        "edition",
        "citation",
        edition_row_number("first.place").alias("position"),
        *(f"first.{name}" for name in heading_cols),
        size("blocks").alias("block_count"),
        array_join("blocks", "\n\n").alias("text"),
        concat_text("ussg|", edition_year(), "|", slugify("citation")).alias(
            "entry_id"
        ),
    )
