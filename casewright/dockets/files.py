"""Docket file layout: filings under ``<pdf root>/<docket>/``, and their exports under ``<text root>/<docket>/``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, length, size, substring_index

from casewright.functions.json_values import parse_json_object, list_at, text_at
from casewright.functions.text import extract_or_null, or_empty, trim_whitespace
from casewright.operators.frames import with_columns_evaluated_once
from casewright.operators.numbering import apply_ordered_limit, with_row_number

PDF_ROOT, TEXT_ROOT = "cases/pdf", "cases/text"
PDF_ENDING = ".pdf"
EXPORT_ENDING = ".docintel.json"


def file_name() -> Column:
    """Return the base name of ``file_path``."""
    return substring_index("file_path", "/", -1)


def document_id() -> Column:
    """Return the export's file name without its suffix."""
    return left(file_name(), length(file_name()) - len(EXPORT_ENDING))


def filter_docket_files(
    files: DataFrame, root: str, suffix: str, dockets: Sequence[str] = ()
) -> DataFrame:
    """Return files with ``suffix`` at any depth under ``root``, optionally filtered by docket. Duplicates are kept.

    ``docket_id`` is the first folder below the root, or null if that name is not numeric.
    """
    path = col("file_path")
    matched_df = files.filter(
        path.startswith(f"{root}/") & path.endswith(suffix)
    ).withColumn("docket_id", extract_or_null(path, f"^{re.escape(root)}/([0-9]+)/"))
    return matched_df.filter(col("docket_id").isin(*dockets)) if dockets else matched_df


def filter_docket_exports(files: DataFrame, dockets: Sequence[str] = ()) -> DataFrame:
    """Return each docket's documents: the exports in its folder or a direct subfolder. Duplicates are kept."""
    exports = filter_docket_files(files, TEXT_ROOT, EXPORT_ENDING, dockets)
    return exports.filter(
        col("file_path").rlike(rf"^{TEXT_ROOT}/[0-9]+/(?:[^/]+/)?[^/]+\z")
    )


def stray_exports(files: DataFrame) -> DataFrame:
    """Return the paths of exports that have no docket because their folder name is not numeric."""
    return (
        filter_docket_files(files, TEXT_ROOT, EXPORT_ENDING)
        .filter("docket_id is null")
        .select("file_path")
        .distinct()
    )


def build_file_listing(
    files: DataFrame, dockets: Sequence[str] = (), limit: int | None = None
) -> DataFrame:
    """List each docket's documents, numbered in path order, with the docket's file count. No content is read."""
    paths = (
        filter_docket_exports(files, dockets)
        .select("file_path", "docket_id")
        .distinct()
    )
    listing = with_row_number(
        paths, ["docket_id"], ["file_path"], total="docket_file_count"
    ).select(
        "file_path",
        "docket_id",
        document_id().alias("document_id"),
        "position",
        "docket_file_count",
    )
    return apply_ordered_limit(listing, ["file_path"], limit)


def with_export_contents(exports: DataFrame) -> DataFrame:
    """Replace ``content`` with its parsed fields and a ``readable`` flag that is true if it is a JSON object."""
    export = col("export")
    fields = {
        "readable": export.isNotNull(),
        "source_file_name": text_at(export, "$.source_file_name"),
        "source_pdf_path": text_at(export, "$.source_pdf_path"),
        "page_count": size(list_at(export, "$.pages")),
        "text": trim_whitespace(or_empty(text_at(export, "$.full_text"))),
    }
    return (
        with_columns_evaluated_once(exports, export=parse_json_object("content"))
        .withColumns(fields)
        .drop("content", "export")
    )
