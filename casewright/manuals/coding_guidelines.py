"""Split the coding guidelines into sections and search chunks using the headings in the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_max, col, concat_ws, size, substring

from casewright.functions.chunks import MAX_CHUNK_CHARS
from casewright.functions.text import concat_text, or_empty, slugify
from casewright.manuals.chunking import PATH_SEPARATOR, piecewise_chunks, prepend_header
from casewright.manuals.editions import edition_year, edition_row_number
from casewright.manuals.pages import heading_level, explode_page_lines
from casewright.operators.outline import (
    group_lines_by_heading,
    forward_fill_heading,
    running_window,
)

# Heading prefix pattern for each level, top level first.
HEADING_PATTERNS = {
    "top_heading": r"Section [IVX]+",
    "chapter_heading": r"\d+\.\s+Chapter\s+\d+:",
    "subsection_heading": r"[a-z]\.\s+",
}
PREVIEW_CHARS = 300


def guideline_sections(pages: DataFrame) -> DataFrame:
    """Return one row per non-empty lettered subsection, with its parent headings and page range."""
    lines = explode_page_lines(pages).withColumn(
        "level", heading_level(col("line"), tuple(HEADING_PATTERNS.values()))
    )
    preceding_window = running_window("edition", "place")
    subsections = (
        group_lines_by_heading(lines, "edition")
        .withColumns(
            {
                name: forward_fill_heading("line", level, preceding_window)
                for level, name in enumerate(HEADING_PATTERNS, 1)
            }
        )
        .filter(col("subsection_heading").isNotNull() & (size("body") > 0))
        .withColumns(
            {
                "semantic_path": concat_ws(PATH_SEPARATOR, *HEADING_PATTERNS),
                "text": array_join("body.line", "\n"),
            }
        )
    )
    return subsections.select(
        "edition",
        edition_row_number("place").alias("position"),
        slugify("semantic_path").alias("section_id"),
        *HEADING_PATTERNS,
        "semantic_path",
        col("page_number").alias("page_start"),
        array_max("body.page_number").alias("page_end"),
        substring("text", 1, PREVIEW_CHARS).alias("preview"),
        "text",
    )


def guideline_chunks(
    sections: DataFrame, max_chars: int = MAX_CHUNK_CHARS
) -> DataFrame:
    """Prepend each subsection's headings to its text and split the result into search chunks."""
    title = concat_text("Coding guidelines ", edition_year())
    headings = {
        "Document": title,
        "Top heading": or_empty("top_heading"),
        "Chapter": or_empty("chapter_heading"),
        "Subsection": col("subsection_heading"),
    }
    annotated_sections = sections.select(
        "edition",
        "position",
        "semantic_path",
        title.alias("document_title"),
        col("subsection_heading").alias("chunk_title"),
        concat_text(col("edition"), "/coding.pdf").alias("source_path"),
        prepend_header(col("text"), headings).alias("text"),
    )
    return piecewise_chunks(annotated_sections, "guidelines", max_chars)
