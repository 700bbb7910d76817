"""Extract normalised pages and lines from the paginated manuals, using each edition's preferred source."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    shiftleft,
    split,
    transform,
    try_variant_get,
    when,
)

from casewright.functions.json_values import parse_json_object, string_at, text_at
from casewright.functions.markup import entities_decoded
from casewright.functions.text import split_lines, normalise_whitespace
from casewright.manuals.editions import find_edition_files
from casewright.operators.frames import union_by_name, with_columns_evaluated_once
from casewright.operators.keyed import first_per_key
from casewright.session import use_small_batches

MANUALS = ("coding", "sentencing")

# File suffix for each source of manual text, in priority order.
SOURCE_SUFFIXES = {
    "export": ".docintel.json",
    "service": ".service.json",
    "pdf": ".pdf",
}


def _parse_sources(files: DataFrame, manual: str) -> DataFrame:
    """Parse each source file of a manual into normalised ``pages``, which is null for unreadable files."""
    suffix_pattern = "|".join(re.escape(suffix) for suffix in SOURCE_SUFFIXES.values())
    source = coalesce(
        *(
            when(col("file_path").endswith(suffix), name)
            for name, suffix in SOURCE_SUFFIXES.items()
        )
    )
    json_pages = try_variant_get(
        parse_json_object("content"), "$.pages", "array<variant>"
    )
    pages = when(col("source") == "pdf", split("content", "\f")).otherwise(
        transform(
            json_pages,
            lambda page: coalesce(
                text_at(page, "$.text"), string_at(page, "$"), lit("")
            ),
        )
    )
    candidates = find_edition_files(files, f"{manual}(?:{suffix_pattern})").withColumn(
        "source", source
    )
    if manual == "sentencing":
        use_small_batches(files.sparkSession)
        candidates = with_columns_evaluated_once(candidates, encoded=pages)
        pages = entities_decoded("encoded")
    normalised = with_columns_evaluated_once(
        candidates, pages=transform(pages, lambda page: normalise_whitespace(page))
    )
    return normalised.drop("content", "encoded")


def _is_usable() -> Column:
    return coalesce(exists("pages", lambda page: page != ""), lit(False))


def extract_manual_pages(files: DataFrame, manual: str) -> DataFrame:
    """Return a manual's ``page_number`` and ``text`` rows from each edition's highest-priority non-empty ``source``."""
    priority = array_position(lit(list(SOURCE_SUFFIXES)), col("source"))
    usable_sources = (
        _parse_sources(files, manual)
        .filter(_is_usable())
        .select("edition", "source", "pages")
    )
    return (
        first_per_key(usable_sources, ["edition"], [priority])
        .select("edition", "source", posexplode_outer("pages").alias("index", "text"))
        .select(
            "edition",
            lit(manual).alias("manual"),
            (col("index") + 1).alias("page_number"),
            "source",
            "text",
        )
    )


def extract_all_pages(files: DataFrame) -> DataFrame:
    """Union the pages of the coding and sentencing manuals."""
    return union_by_name(extract_manual_pages(files, manual) for manual in MANUALS)


def find_page_errors(files: DataFrame) -> DataFrame:
    """Return ``edition``, ``path`` and ``fault`` for unreadable source files and manuals with files but no text."""
    sources = union_by_name(
        _parse_sources(files, manual).withColumn("manual", lit(manual))
        for manual in MANUALS
    )
    manuals = sources.groupBy("edition", "manual").agg(
        collect_set(when(col("pages").isNull(), col("file_path"))).alias("unreadable"),
        bool_or(_is_usable()).alias("usable"),
    )
    empty_manual_path = when(~col("usable"), concat_ws("/", "edition", "manual"))
    error_type = when(col("path") == empty_manual_path, "no_usable_source").otherwise(
        "unreadable_source"
    )
    return manuals.withColumn(
        "path", explode(array_compact(array_append("unreadable", empty_manual_path)))
    ).select("edition", "path", error_type.alias("fault"))


def explode_page_lines(pages: DataFrame, lines: Column | None = None) -> DataFrame:
    """Return one row per line with ``page_number``, 0-based ``line_index``, ``line`` and reading-order key ``place``.

    ``lines`` is an array expression for a page's lines and defaults to its trimmed, non-blank lines.
    """
    lines = split_lines("text") if lines is None else lines
    return pages.select(
        "edition", "page_number", posexplode(lines).alias("line_index", "line")
    ).withColumn(
        "place", shiftleft(col("page_number").cast("bigint"), 32) + col("line_index")
    )


def heading_level(line: Column, patterns: tuple[str, ...]) -> Column:
    """Return the 1-based index of the first pattern matching the start of the line, or null if none matches."""
    return coalesce(
        *(
            when(line.rlike(f"(?U)^(?:{pattern})"), level)
            for level, pattern in enumerate(patterns, 1)
        )
    )
