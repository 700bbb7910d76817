"""Jobs that ingest the hospital extracts, build the cohort and select cases from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casewright.clinical.cases import (
    SAMPLE_SEED,
    SAMPLE_SIZE,
    chosen_cases,
    coding_cases,
)
from casewright.clinical.cohort import Cohort, CohortRule
from casewright.clinical.extracts import (
    BAD_RECORD,
    EXTRACTS,
    get_extract_path,
    read_extract,
)
from casewright.clinical.imports import build_imported_cases, find_incomplete_rows
from casewright.plans.concurrency import run_concurrently
from casewright.plans.lineage import checkpoint_frame
from casewright.sources import storage
from casewright.sources.files import normalize_text_columns
from casewright.sources.layouts import SourceError
from casewright.sources.reports import RunReport, Summary
from casewright.sources.tables import Tables
from casewright.sources.versioned import VersionedTable


def ingest_extracts(tables: Tables, output: str, *, extracts: str) -> Summary:
    """Load the four gzip CSV extracts into the store as typed tables, quarantining malformed records.

    Each extract is read from ``<extracts>/<table>.csv.gz``, unless ``tables`` has a source configured for it.
    """
    spark = tables.spark
    paths = {
        name: tables.sources.get(name, get_extract_path(extracts, name))
        for name in EXTRACTS
    }
    if missing := [path for path in paths.values() if not storage.exists(spark, path)]:
        raise SourceError(f"Missing extracts: {', '.join(missing)}.")
    # Validate all headers before modifying any table.
    raw_dfs = run_concurrently(
        spark, EXTRACTS, lambda name: read_extract(spark, paths[name], name)
    )
    report = RunReport(tables, output, "ingest-extracts")

    def load_extract(name: str) -> int:
        raw_df = raw_dfs[name]
        is_malformed = col(BAD_RECORD).isNotNull()
        observation = Observation()
        observed_df = raw_df.observe(observation, F.count(BAD_RECORD).alias("bad"))
        tables.stored(name).commit(observed_df.filter(~is_malformed).drop(BAD_RECORD))
        # Skip the second scan when the extract has no malformed records.
        return (
            report.add_rows(f"rejected_{name}", raw_df.filter(is_malformed))
            if observation.get["bad"]
            else 0
        )

    return report.finish(
        extracts=paths, rejected_records=run_concurrently(spark, EXTRACTS, load_extract)
    )


def build_cohort(
    tables: Tables,
    output: str,
    *,
    mode: str = "errorifexists",
    dry_run: bool = False,
    first_year: int = CohortRule.first_year,
    last_year: int = CohortRule.last_year,
) -> Summary:
    """Write the cohort as the Parquet table ``coding_cases``; a dry run writes only the summary.

    The table is written to the store, where the evaluation jobs read it, or to the output folder if there is no store.
    ``mode`` is the save mode: overwrite, append, ignore or errorifexists. A missing change log raises ``SourceError``.
    """
    cohort = Cohort(tables, CohortRule(first_year, last_year))
    if missing := cohort.missing_log_years():
        years = ", ".join(map(str, missing))
        raise SourceError(
            f"There is no change log for {years}, so changed codes could not be excluded."
        )
    report = RunReport(tables, output, "build-cohort")
    invalid_changes = cohort.changes.dropna(subset="fault")
    table = VersionedTable(tables.spark, f"{tables.store or output}/coding_cases")
    if not dry_run:
        table.save(cohort.dataset(), mode)
    return report.finish(
        rule=str(cohort.rule),
        dataset=None if dry_run else table.latest_folder(),
        mode=mode,
        faulty_change_lines=(
            invalid_changes.count()
            if dry_run
            else report.add_rows("faulty_change_lines", invalid_changes)
        ),
        counts=cohort.funnel().first().asDict(),
    )


def import_cases(
    tables: Tables, output: str, *, dataset: str, mode: str = "errorifexists"
) -> Summary:
    """Import a CSV, TSV, JSON or Parquet dataset as ``coding_cases``, the input to coding runs and evaluations.

    Labels may be arrays or strings. Rows with missing text or labels, and values of the wrong type, are reported.
    """
    source = Tables(tables.spark, sources={"coding_cases": dataset})
    report = RunReport(source, output, "import-cases")
    source_df = checkpoint_frame(normalize_text_columns(source["coding_cases"]))
    column_mapping = {
        "case_summary": "input_text",
        "expected_codes": "output_icd_codes",
    }
    tables.stored("coding_cases").save(
        build_imported_cases(source_df).withColumnsRenamed(column_mapping), mode
    )
    return report.finish(
        cases=tables["coding_cases"].count(),
        dropped_rows=report.add_rows("dropped_rows", find_incomplete_rows(source_df)),
    )


def choose_cases(
    tables: Tables,
    output: str,
    *,
    cases: Sequence[str] = (),
    sample: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    key_order: bool = False,
) -> Summary:
    """Write a sample of the cohort, or the specified cases, as a drop-in replacement for ``coding_cases``.

    Case keys have the form hadm_id:subject_id:note_id. ``key_order`` takes the first cases by key instead of a
    random sample.
    """
    report = RunReport(tables, output, "choose-cases")
    selected_df = chosen_cases(
        coding_cases(tables), cases, sample, None if key_order else seed
    )
    count = report.add_rows(
        "cases.parquet",
        selected_df.withColumnRenamed("expected_codes", "output_icd_codes"),
        "parquet",
    )
    return report.finish(dataset=f"{report.folder}/cases.parquet", cases=count)
