"""Queries that compute manual catalogues and search chunks from a directory of tables.

``jobs.build_catalogues`` persists the catalogues and reports unreadable sources and malformed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.manuals import (
    code_tree,
    coding_guidelines,
    editions,
    pages,
    sentencing,
    statutes,
    term_index,
)
from casewright.manuals.catalogues import Catalogues, find_source_errors
from casewright.sources.tables import Tables

_TREE_POSITION_COLUMNS = ("edition", "position", "parent_position", "depth")
_TREE_CHUNK_COLUMNS = (
    "edition",
    "position",
    "chunk_id",
    "code",
    "semantic_path",
    "text",
    "estimated_tokens",
)
_CHUNK_KEY_COLUMNS = ("edition", "position", "piece", "chunk_id")


def _load_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["source_files"]


def _load_catalogue(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Catalogues(_load_source_files(spark, data_dir))[name]


def manual_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editions in the file store, each with its selected statute file."""
    return editions.editions(_load_source_files(spark, data_dir))


def manual_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised page text for the paginated manuals; ``manual_source_faults`` lists source errors."""
    return pages.extract_all_pages(_load_source_files(spark, data_dir))


def manual_source_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable page sources, manuals with no usable source, and malformed XML files."""
    return find_source_errors(_load_source_files(spark, data_dir))


def code_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chapters, sections and codes of the code lists; ``manual_source_faults`` lists malformed files."""
    nodes = _load_catalogue(spark, data_dir, "code_nodes")
    return nodes.select(
        *_TREE_POSITION_COLUMNS, "kind", "code", "description", "child_count", "notes"
    )


def term_index_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term index entries with their paths; ``manual_source_faults`` lists malformed files."""
    nodes = _load_catalogue(spark, data_dir, "term_nodes")
    return nodes.select(
        *_TREE_POSITION_COLUMNS,
        "letter",
        "title",
        "term_path",
        "code",
        "see",
        "see_also",
        "child_count",
    )


def term_reference_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each "see" reference in the term index to its final main term, or flag it as dangling or cyclic."""
    return term_index.resolve_see_references(
        _load_catalogue(spark, data_dir, "term_nodes")
    )


def coding_guideline_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lettered subsections of the coding guidelines."""
    return _load_catalogue(spark, data_dir, "coding_sections")


def coding_guideline_toc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of contents of the coding guidelines."""
    return _load_catalogue(spark, data_dir, "coding_contents")


def coding_guideline_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alias, page range and body text for each entry in the coding guidelines' table of contents."""
    slices = _load_catalogue(spark, data_dir, "coding_slices")
    return slices.select(
        "edition", "position", "alias", "page_start", "page_end", "text"
    )


def sentencing_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guideline sections of the sentencing manuals."""
    return _load_catalogue(spark, data_dir, "sentencing_sections").drop("entry_id")


def sentencing_toc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchical table of contents of each sentencing manual."""
    return _load_catalogue(spark, data_dir, "sentencing_contents").drop(
        "chapter_heading", "part_heading"
    )


def statute_guideline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentencing manual's mapping from statutes to guideline sections."""
    return _load_catalogue(spark, data_dir, "statute_index")


def statute_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections of the statute books as plain text."""
    heading_cols = (
        "document_title",
        "part_heading",
        "chapter_heading",
        "section_heading",
    )
    sections = _load_catalogue(spark, data_dir, "statute_sections")
    return sections.select(
        "edition", "position", "entry_id", *heading_cols, "citation", "text"
    )


def statute_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chapters of the statute books with their section IDs."""
    return _load_catalogue(spark, data_dir, "statute_chapters")


def coding_guideline_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search chunks for the coding guidelines."""
    chunks = coding_guidelines.guideline_chunks(
        _load_catalogue(spark, data_dir, "coding_sections")
    )
    return chunks.select(*_CHUNK_KEY_COLUMNS, "chunk_title", "text", "estimated_tokens")


def code_tree_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search chunks for the code lists."""
    return code_tree.code_chunks(_load_catalogue(spark, data_dir, "code_nodes")).select(
        *_TREE_CHUNK_COLUMNS
    )


def term_index_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search chunks for the term indexes."""
    return term_index.term_chunks(
        _load_catalogue(spark, data_dir, "term_nodes")
    ).select(*_TREE_CHUNK_COLUMNS)


def sentencing_manual_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search chunks for the sentencing manuals."""
    chunks = sentencing.manual_chunks(
        _load_catalogue(spark, data_dir, "sentencing_pages")
    )
    return chunks.select(
        *_CHUNK_KEY_COLUMNS, "citation", "semantic_path", "text", "estimated_tokens"
    )


def statute_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search chunks for the statute books."""
    chunks = statutes.statute_chunks(
        _load_catalogue(spark, data_dir, "statute_sections")
    )
    return chunks.select(
        *_CHUNK_KEY_COLUMNS,
        "citation",
        "chunk_title",
        "semantic_path",
        "text",
        "estimated_tokens",
    )
