"""Jobs that ingest, recognise, export, list and bundle docket files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substr, when

from casewright.dockets.bundles import (
    MAX_SUMMARY_CHARS,
    select_bundle_documents,
    build_docket_bundles,
    unreadable_exports,
)
from casewright.dockets.export import (
    STATUSES,
    build_export_files,
    build_export_path,
    plan_exports,
)
from casewright.dockets.files import (
    PDF_ENDING,
    PDF_ROOT,
    TEXT_ROOT,
    build_file_listing,
    stray_exports,
)
from casewright.dockets.recognition import recognise_all, text_layer_recogniser
from casewright.dockets.scans import (
    SCAN_STATUSES,
    Progress,
    packed_text_recogniser,
    recognise_filing_scans,
)
from casewright.functions.text import concat_text
from casewright.operators.frames import union_by_name
from casewright.operators.plugins import Plugin
from casewright.plans.lineage import checkpoint_frame
from casewright.sources import storage
from casewright.sources.file_store import scan_file_store, write_files
from casewright.sources.layouts import SourceError
from casewright.sources.reports import RunReport, Summary, count_by_value
from casewright.sources.tables import Tables
from casewright.streaming.runner import Pace, run


def scan_files(tables: Tables, output: str, *, root: str) -> Summary:
    """Load a directory tree of manuals, cases and releases into the store's ``source_files`` table."""
    # Sorting by path enables data skipping for jobs that read only part of the tree.
    tables.stored("source_files").commit(
        scan_file_store(tables.spark, root).sortWithinPartitions("file_path")
    )
    counts = (
        tables["source_files"]
        .selectExpr("count(*) as files", "count_if(content is null) as unreadable")
        .first()
    )
    return RunReport(tables, output, "scan-files").finish(root=root, **counts.asDict())


def recognise_scans(
    tables: Tables, output: str, *, recogniser: Plugin = text_layer_recogniser
) -> Summary:
    """Extract the page text of all scanned files into the store's ``recognised_files`` table, reporting failures."""
    report = RunReport(tables, output, "recognise-scans")
    tables.stored("recognised_files").commit(
        recognise_all(tables["source_files"], recogniser)
    )
    recognised_df = tables["recognised_files"]
    report.add_rows(
        "failed",
        recognised_df.dropna(subset="error").select("file_path", "error", "attempts"),
    )
    return report.finish(
        **count_by_value(recognised_df, "status", ("recognised", "blank", "failed"))
    )


def _write_exports(report: RunReport, plan: DataFrame, target: str) -> DataFrame:
    """Write the exports of a checkpointed plan, append its rows to the report's manifest, and return those rows."""
    write_results = checkpoint_frame(
        write_files(build_export_files(plan), target)
    ).withColumnRenamed("file_path", "output_json_path")
    write_failed = col("write_error").isNotNull()
    manifest = plan.drop("pages").join(
        write_results.filter(write_failed), "output_json_path", "left"
    )
    manifest = manifest.withColumns(
        {
            "status": when(write_failed, "failed").otherwise(col("status")),
            "error_type": when(write_failed, "unwritable").otherwise(col("error_type")),
            "error_message": coalesce("write_error", "error_message"),
        }
    ).drop("write_error")
    report.add_rows("manifest.jsonl", manifest, mode="append")
    report.add_rows("manifest.csv", manifest, "csv", mode="append")
    return manifest


def export_filings(
    tables: Tables,
    output: str,
    *,
    target: str,
    pdf_root: str = PDF_ROOT,
    text_root: str = TEXT_ROOT,
    dockets: Sequence[str] = (),
    limit: int | None = None,
    overwrite: bool = False,
    recogniser: Plugin | None = None,
) -> Summary:
    """Write a JSON export under ``target`` for every filing not yet exported, and a manifest of all filings.

    Exports already in ``source_files`` or under ``target`` are skipped, so an interrupted run can resume.
    A filing that cannot be read or written is marked as failed in the manifest and does not fail the job.
    """
    report = RunReport(tables, output, "export-filings")
    files = union_by_name(
        [tables["source_files"], scan_file_store(tables.spark, target)]
    )
    plan_options = {
        "pdf_root": pdf_root,
        "text_root": text_root,
        "dockets": dockets,
        "limit": limit,
    }
    plan = checkpoint_frame(
        plan_exports(files, overwrite=overwrite, recogniser=recogniser, **plan_options)
    )
    return report.finish(
        target=target,
        **count_by_value(_write_exports(report, plan, target), "status", STATUSES),
    )


def export_scans(
    tables: Tables,
    output: str,
    *,
    scans: str,
    target: str,
    recogniser: Plugin = packed_text_recogniser,
    files_per_step: int = 10_000,
) -> Summary:
    """Run the recogniser on the bytes of every filing under ``scans/<docket>/`` and export the text to ``target``.

    Files are processed in micro-batches. Each batch appends to the manifest, then logs the counts, throughput and
    estimated time remaining and saves them as ``progress/<batch_id>.json`` in the report.
    """
    spark = tables.spark
    report = RunReport(tables, output, "export-scans")
    if not storage.exists(spark, scans):
        raise SourceError(f"There is no folder of scans at {scans}.")
    options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{PDF_ENDING}"}
    listing = spark.read.load(scans, "binaryFile", **options)
    path = concat_text(
        PDF_ROOT, substr("path", lit(len(storage.qualify_path(spark, scans)) + 1))
    )
    progress = Progress(listing.count())

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        plan = recognise_filing_scans(
            batch_df.select(path.alias("file_path"), "content"), recogniser
        )
        plan = checkpoint_frame(
            plan.withColumn(
                "output_json_path", build_export_path(col("source_pdf_path"))
            )
        )
        progress.done.update(
            count_by_value(
                _write_exports(report, plan, target), "status", SCAN_STATUSES
            )
        )
        report.add_json(f"progress/{batch_id:06d}", progress.report())
        logging.getLogger(__name__).info("Scans so far: %s", progress.report())

    stream = spark.readStream.load(
        scans,
        "binaryFile",
        listing.schema,
        maxFilesPerTrigger=files_per_step,
        **options,
    )
    run(stream.writeStream.foreachBatch(export_batch), f"{report.folder}/steps", Pace())
    return report.finish(scans=scans, target=target, **progress.report())


def list_documents(
    tables: Tables,
    output: str,
    *,
    dockets: Sequence[str] = (),
    limit: int | None = None,
) -> Summary:
    """List each docket's exported documents, and report exports that do not belong to any docket."""
    report = RunReport(tables, output, "list-documents")
    files = tables["source_files"]
    return report.finish(
        documents=report.add_rows(
            "documents", build_file_listing(files, dockets, limit)
        ),
        stray_exports=report.add_rows("stray_exports", stray_exports(files)),
    )


def bundle_dockets(
    tables: Tables,
    output: str,
    *,
    budget: int = MAX_SUMMARY_CHARS,
    dockets: Sequence[str] = (),
    max_documents: int | None = None,
    max_document_chars: int | None = None,
    guideline_year: int | None = None,
) -> Summary:
    """Write each docket's case summary and document list, and report unreadable exports.

    ``guideline_year`` is added to every bundle to tell the reviewer which manual applies.
    """
    report = RunReport(tables, output, "bundle-dockets")
    files = tables["source_files"]
    bundles = build_docket_bundles(
        files,
        budget,
        dockets=dockets,
        max_documents=max_documents,
        max_document_chars=max_document_chars,
    ).withColumn("guideline_year", lit(guideline_year).cast("int"))
    return report.finish(
        dockets=report.add_rows("bundles", bundles, "parquet"),
        documents=report.add_rows(
            "documents",
            select_bundle_documents(files, dockets, max_documents),
            "parquet",
        ),
        unreadable_exports=report.add_rows(
            "unreadable_exports", unreadable_exports(files, dockets)
        ),
    )
