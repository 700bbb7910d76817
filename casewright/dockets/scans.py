"""Text recognition for binary scans of filings, with progress tracking."""

from __future__ import annotations

import gzip
from collections import Counter
from dataclasses import dataclass, field
from time import monotonic
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, expr, get, length, lit, split, substr

from casewright.dockets.files import PDF_ENDING, PDF_ROOT, filter_docket_files
from casewright.dockets.recognition import full_text, with_recognised_pages
from casewright.functions.text import WHITE_SPACE
from casewright.operators.frames import union_by_name
from casewright.operators.plugins import Plugin

SCAN_STATUSES = ("exported", "failed")


class EmptyFileError(ValueError):
    """The scanned file is empty (zero bytes)."""


class NoTextError(ValueError):
    """All pages of a scan are blank."""


def _unpack_pages(data: bytes) -> list[str] | Exception:
    if not data:
        return EmptyFileError("no bytes")
    pages = gzip.decompress(data).decode().split("\f")
    return (
        pages
        if any(page.strip(WHITE_SPACE) for page in pages)
        else NoTextError(f"blank pages: {len(pages)}")
    )


def packed_text_recogniser(files: list[dict[str, Any]]) -> list[list[str] | Exception]:
    """Decompress scans whose ``content`` is a gzipped text layer and split them into pages at form feeds."""
    return [_unpack_pages(file["content"]) for file in files]


def recognise_filing_scans(
    scans: DataFrame, recogniser: Plugin, pdf_root: str = PDF_ROOT
) -> DataFrame:
    """Return one manifest row, including ``pages``, per filing in ``scans`` (``file_path``, binary ``content``).

    Each failed filing records its own error type and message. Filings outside a docket folder fail as ``bad_docket``
    without being sent to the recogniser.
    """
    filings = filter_docket_files(scans, pdf_root, PDF_ENDING).select(
        "file_path", "docket_id", "content"
    )
    recognised_df = with_recognised_pages(
        filings.filter("docket_id is not null").dropDuplicates(["file_path"]),
        recogniser,
    )
    invalid_docket_df = (
        filings.filter("docket_id is null")
        .select("file_path", lit("bad_docket").alias("error"))
        .distinct()
    )
    error_parts = split("error", ": ", 2)
    return union_by_name([recognised_df, invalid_docket_df]).select(
        col("file_path").alias("source_pdf_path"),
        substr("file_path", lit(len(pdf_root) + 2)).alias("relative_pdf_path"),
        "docket_id",
        expr("if(error is null, 'exported', 'failed') as status"),
        array_size("pages").alias("page_count"),
        length(full_text("pages")).alias("content_length"),
        get(error_parts, 0).alias("error_type"),
        get(error_parts, 1).alias("error_message"),
        "pages",
    )


@dataclass
class Progress:
    """Tracks how many of a run's ``total`` files have been processed, by status."""

    total: int
    done: Counter = field(default_factory=Counter)
    started: float = field(default_factory=monotonic)

    def report(self) -> dict[str, Any]:
        """Return the counts, elapsed time, average throughput and estimated time remaining."""
        processed = self.done.total()
        elapsed = monotonic() - self.started
        return {
            "total": self.total,
            **{status: self.done[status] for status in SCAN_STATUSES},
            "elapsed_seconds": round(elapsed, 1),
            "files_per_minute": round(60 * processed / elapsed, 1),
            "remaining_seconds": (
                round(max(self.total - processed, 0) * elapsed / processed)
                if processed
                else None
            ),
        }
