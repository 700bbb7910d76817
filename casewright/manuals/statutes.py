"""Parse statute HTML into chapters, sections and search chunks using the CSS classes of its headings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    last,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from casewright.functions.arrays import collect_ordered
from casewright.functions.chunks import MAX_CHUNK_CHARS
from casewright.functions.markup import entities_decoded, without_tags
from casewright.functions.text import (
    concat_text,
    slugify,
    normalise_whitespace,
    trim_to_null,
)
from casewright.manuals.chunking import PATH_SEPARATOR, piecewise_chunks, prepend_header
from casewright.manuals.editions import (
    edition_year,
    edition_row_number,
    select_statute_files,
)
from casewright.operators.frames import with_columns_evaluated_once
from casewright.operators.outline import forward_fill_heading, running_window
from casewright.session import use_small_batches

_HEADING_PATTERN = r'(?is)<h([1-4]) class="([^"]+)">(.*?)</h\1>'
_TITLE_CLASS = "usc-title-head"

PART, CHAPTER, SECTION = 1, 2, 3
# CSS classes of the structural headings, top level first.
HEADING_CLASSES = ("part-head", "chapter-head", "section-head")


def statute_outline(files: DataFrame) -> DataFrame:
    """Return each edition's chapter headings and sections with non-empty ``text``, forward-filling parent headings."""
    headings = regexp_extract_all("content", lit(_HEADING_PATTERN), 0).alias("heading")
    bodies = F.slice(split("content", _HEADING_PATTERN), 2, length("content")).alias(
        "body"
    )
    blocks = (
        select_statute_files(files)
        .select(
            "edition",
            "file_path",
            posexplode(arrays_zip(headings, bodies)).alias("place", "division"),
        )
        .withColumn(
            "class", lower(regexp_extract("division.heading", _HEADING_PATTERN, 2))
        )
        .withColumn(
            "level",
            nullif(array_position(lit(list(HEADING_CLASSES)), col("class")), lit(0)),
        )
    )
    level = col("level")
    markup = [
        regexp_extract("division.heading", _HEADING_PATTERN, 3),
        when(level == SECTION, col("division.body")),
    ]
    use_small_batches(blocks.sparkSession)
    decoded = blocks.withColumn(
        "plain", entities_decoded(array(*map(without_tags, markup)))
    )
    normalised = with_columns_evaluated_once(
        decoded,
        heading=normalise_whitespace(col("plain")[0]),
        text=normalise_whitespace(col("plain")[1]),
    )
    window = running_window("edition", "place")
    parsed_title = last(
        when(col("class") == _TITLE_CLASS, col("heading")), ignorenulls=True
    ).over(window)
    default_title = concat_text("Title 18 United States Code (", edition_year(), ")")
    citation = concat_text(
        "18 U.S.C. § ", trim_to_null(regexp_extract("heading", r"§([^.\]]*)", 1))
    )
    return (
        normalised.select(
            "edition",
            "file_path",
            "place",
            (level == SECTION).alias("is_section"),
            ((level == CHAPTER) | (col("text") != "")).alias("is_listed"),
            coalesce(parsed_title, default_title).alias("document_title"),
            forward_fill_heading("heading", PART, window).alias("part_heading"),
            forward_fill_heading("heading", CHAPTER, window).alias("chapter_heading"),
            col("heading").alias("section_heading"),
            citation.alias("citation"),
            concat_text(
                "title18-section|",
                edition_year(),
                "|",
                coalesce(citation, slugify("heading")),
            ).alias("entry_id"),
            "text",
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def statute_sections(outline: DataFrame) -> DataFrame:
    """Return the section rows from ``statute_outline``, numbered by ``position`` within each edition."""
    return (
        outline.filter("is_section")
        .withColumn("position", edition_row_number("place"))
        .drop("place", "is_section")
    )


def statute_chapters(outline: DataFrame) -> DataFrame:
    """Return chapters with their section IDs, keeping empty chapters and merging those with duplicate headings."""
    chapter_id = concat_text(
        "title18-chapter|",
        edition_year(),
        "|",
        coalesce(slugify("chapter_heading"), lit("unscoped")),
    )
    chapters = outline.groupBy("edition", chapter_id.alias("chapter_id")).agg(
        F.min(struct("place", "part_heading", "chapter_heading")).alias("first"),
        collect_ordered("entry_id", "place", where=col("is_section")).alias(
            "entry_ids"
        ),
    )
    return chapters.select(
        "edition",
        "chapter_id",
        edition_row_number("first.place").alias("position"),
        "first.part_heading",
        "first.chapter_heading",
        size("entry_ids").alias("section_count"),
        "entry_ids",
    )


def statute_chunks(sections: DataFrame, max_chars: int = MAX_CHUNK_CHARS) -> DataFrame:
    """Build search chunks from each statute section, prefixed with its headings."""
    headings = {
        "Document": col("document_title"),
        "Part": col("part_heading"),
        "Chapter": col("chapter_heading"),
        "Section": col("section_heading"),
    }
    chunk_inputs = sections.select(
        "edition",
        "position",
        "citation",
        "document_title",
        edition_year().alias("source_year"),
        col("section_heading").alias("chunk_title"),
        concat_ws(PATH_SEPARATOR, *headings.values()).alias("semantic_path"),
        col("file_path").alias("source_path"),
        prepend_header(col("text"), headings).alias("text"),
    )
    return piecewise_chunks(chunk_inputs, "usc_title18", max_chars)
