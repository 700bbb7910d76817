"""Docket file, export and bundle queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.dockets import bundles
from casewright.dockets.export import MANIFEST_COLUMNS, plan_exports
from casewright.dockets.files import build_file_listing
from casewright.dockets.recognition import recognise_all
from casewright.sources.tables import Tables


def docket_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export manifest for all filings. ``jobs.export_filings`` writes the exports and the manifest."""
    return plan_exports(Tables(spark, data_dir)["source_files"]).select(
        *MANIFEST_COLUMNS
    )


def pdf_text_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages or the error for each scanned file. ``jobs.recognise_scans`` accepts a custom recogniser."""
    return recognise_all(Tables(spark, data_dir)["source_files"])


def docket_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each docket's exports, numbered by path. ``jobs.list_documents`` also reports exports with no docket."""
    return build_file_listing(Tables(spark, data_dir)["source_files"])


def docket_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each docket's case summary. ``jobs.bundle_dockets`` also reports unreadable exports."""
    return bundles.build_docket_bundles(Tables(spark, data_dir)["source_files"])
