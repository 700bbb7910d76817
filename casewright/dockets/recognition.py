"""Extract page text from scanned files using a pluggable recogniser."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    length,
    struct,
    transform,
)

from casewright.dockets.files import PDF_ENDING
from casewright.functions.text import or_empty, split_lines
from casewright.operators.frames import column_or_null
from casewright.operators.plugins import Plugin, with_plugin_result
from casewright.plans.concurrency import repartition_across_cores


def text_layer_recogniser(files: list[dict[str, Any]]) -> list[list[str] | Exception]:
    """Split files whose ``content`` is already a text layer into pages at form feeds.

    A recogniser receives each file's ``file_path``, ``content`` and ``uri``, and returns its pages. Listings have no
    content for binary files, so an OCR recogniser must fetch the ``uri`` or pass it to its service.
    """
    return [
        (
            OSError("the file is unreadable")
            if file["content"] is None
            else file["content"].split("\f")
        )
        for file in files
    ]


def clean_pages(pages: Column) -> Column:
    """Trim each page's lines and drop the blank ones. Blank pages are kept to preserve page numbering."""
    return transform(
        pages, lambda page: array_join(split_lines(or_empty(page), r"\r\n"), "\n")
    )


def full_text(pages_col: str) -> Column:
    """Concatenate the non-empty cleaned pages, separated by newlines."""
    return array_join(array_remove(pages_col, ""), "\n")


def with_recognised_pages(
    scans: DataFrame, recogniser: Plugin, batch_size: int = 8, max_attempts: int = 2
) -> DataFrame:
    """Replace each file's ``content`` with its cleaned ``pages``, or with the recogniser's ``error``."""
    file_struct = struct(
        "file_path", "content", column_or_null(scans, "uri", "string").alias("uri")
    )
    plugin_options = {"batch_size": batch_size, "attempts": max_attempts}
    recognised_df = with_plugin_result(
        repartition_across_cores(scans, "file_path"),
        recogniser,
        file_struct,
        "array<string>",
        check=list,
        **plugin_options,
    )
    return recognised_df.withColumn("pages", clean_pages(col("result"))).drop(
        "content", "result"
    )


def recognise_all(
    files: DataFrame, recogniser: Plugin = text_layer_recogniser
) -> DataFrame:
    """Return one row per scanned filing or manual, with its ``status`` (recognised, blank or failed) and text."""
    scans = files.filter(col("file_path").endswith(PDF_ENDING))
    recognised_df = with_recognised_pages(
        scans.dropDuplicates(["file_path"]), recogniser
    )
    return recognised_df.withColumn(
        "content_length", length(full_text("pages"))
    ).selectExpr(
        "file_path",
        "if(error is not null, 'failed', if(content_length = 0, 'blank', 'recognised')) as status",
        "error",
        "attempts",
        "array_size(pages) as page_count",
        "content_length",
        "pages",
    )
