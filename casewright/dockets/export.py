"""Incremental export of filing text to JSON files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    length,
    lit,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from casewright.dockets.files import (
    EXPORT_ENDING,
    PDF_ENDING,
    PDF_ROOT,
    TEXT_ROOT,
    filter_docket_files,
)
from casewright.dockets.recognition import clean_pages, full_text, with_recognised_pages
from casewright.functions.json_values import integer_at, parse_json_object
from casewright.functions.text import concat_text
from casewright.operators.frames import (
    column_or_null,
    union_by_name,
    with_columns_evaluated_once,
)
from casewright.operators.numbering import apply_ordered_limit
from casewright.operators.plugins import Plugin

MANIFEST_COLUMNS = (
    "source_pdf_path",
    "docket_id",
    "output_json_path",
    "status",
    "error_type",
    "page_count",
    "content_length",
)
STATUSES = ("exported", "skipped_existing", "failed")


def _read_existing_exports(files: DataFrame, text_root: str) -> DataFrame:
    """Return the page count and content length recorded in each existing export, where parseable."""
    exports = with_columns_evaluated_once(
        filter_docket_files(files, text_root, EXPORT_ENDING),
        export=parse_json_object("content"),
    )
    sizes = struct(
        *(
            integer_at("export", f"$.{name}").alias(name)
            for name in ("page_count", "content_length")
        )
    )
    metadata_df = exports.select(
        col("file_path").alias("output_json_path"), sizes.alias("existing")
    )
    return metadata_df.dropDuplicates(["output_json_path"])


def build_export_path(
    pdf_path: Column, pdf_root: str = PDF_ROOT, text_root: str = TEXT_ROOT
) -> Column:
    """Map a filing's PDF path to its JSON export path."""
    stem = substr(
        pdf_path,
        lit(len(pdf_root) + 1),
        length(pdf_path) - len(pdf_root) - len(PDF_ENDING),
    )
    return concat_text(text_root, stem, EXPORT_ENDING)


def plan_exports(
    files: DataFrame,
    *,
    pdf_root: str = PDF_ROOT,
    text_root: str = TEXT_ROOT,
    dockets: Sequence[str] = (),
    limit: int | None = None,
    overwrite: bool = False,
    recogniser: Plugin | None = None,
) -> DataFrame:
    """Build the manifest for an export run, including the ``pages`` of each filing to export.

    Pages come from a filing's text layer, or from the recogniser, which runs only on filings that need an export.
    Recogniser errors are recorded in ``error_message``.
    """
    path = col("file_path")
    uri = column_or_null(files, "uri", "string").alias("uri")
    filings = filter_docket_files(files, pdf_root, PDF_ENDING, dockets).select(
        path,
        "docket_id",
        "content",
        uri,
        build_export_path(path, pdf_root, text_root).alias("output_json_path"),
    )
    filings = apply_ordered_limit(
        filings.dropDuplicates(["output_json_path"]), [path], limit
    )
    joined_df = filings.join(
        _read_existing_exports(files, text_root).filter(lit(not overwrite)),
        "output_json_path",
        "left",
    )
    has_docket = col("docket_id").isNotNull()
    existing = col("existing")
    needs_export = has_docket & existing.isNull()
    is_skipped = has_docket & existing.isNotNull()
    if recogniser is None:
        pages_df = joined_df.withColumn(
            "pages", when(needs_export, clean_pages(split("content", "\f")))
        )
    else:
        pages_df = union_by_name(
            [
                with_recognised_pages(joined_df.filter(needs_export), recogniser),
                joined_df.filter(~needs_export),
            ]
        )
    has_pages = col("pages").isNotNull()
    return pages_df.select(
        path.alias("source_pdf_path"),
        "docket_id",
        "output_json_path",
        when(is_skipped, "skipped_existing")
        .when(has_pages, "exported")
        .otherwise("failed")
        .alias("status"),
        when(~has_docket, "bad_docket")
        .when(needs_export & ~has_pages, "unreadable")
        .alias("error_type"),
        when(is_skipped, existing["page_count"])
        .otherwise(array_size("pages"))
        .alias("page_count"),
        when(is_skipped, existing["content_length"])
        .otherwise(length(full_text("pages")))
        .alias("content_length"),
        column_or_null(pages_df, "error", "string").alias("error_message"),
        "pages",
    )


def build_export_files(plan: DataFrame) -> DataFrame:
    """Return the ``file_path`` and JSON ``content`` of each export to be written for the plan."""

    def build_page_struct(text: Column, index: Column) -> Column:
        return struct((index + 1).alias("page_number"), text.alias("text"))

    payload = struct(
        "docket_id",
        "source_pdf_path",
        substring_index("source_pdf_path", "/", -1).alias("source_file_name"),
        "page_count",
        "content_length",
        full_text("pages").alias("full_text"),
        transform("pages", build_page_struct).alias("pages"),
    )
    pending_df = plan.filter("status = 'exported'")
    return pending_df.select(
        col("output_json_path").alias("file_path"), to_json(payload).alias("content")
    )
