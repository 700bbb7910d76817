"""Read-only queries that preview the results of the review jobs for a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casewright.review import (
    artifacts,
    evidence,
    generation,
    queue,
    release,
    released_files,
)
from casewright.review.dataset import apply_verdicts, merge_cases
from casewright.review.decisions import get_completed_verdicts, build_approval_copies
from casewright.review.screening import screen_artifacts
from casewright.review.store import (
    ARTIFACTS,
    CURRENT_VERSION,
    DATASET,
    DECISIONS,
    upsert_rows,
    version,
)
from casewright.sources.logs import get_distinct_calls
from casewright.sources.tables import Tables

# Default run timestamp, fixed so that query results are reproducible.
AS_OF = "2025-03-01T00:00:00+00:00"

_APPROVAL_COLUMNS = ("approved", "review_decision", "approved_by")


def _load_latest_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return artifacts.get_latest_artifacts(Tables(spark, data_dir)[ARTIFACTS])


def case_fact_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artifact's screening verdict, with the label and cleaned facts for eligible artifacts."""
    verdicts = screen_artifacts(_load_latest_artifacts(spark, data_dir))
    return verdicts.select(
        "docket_id",
        "review_version",
        "verdict",
        "offense_level",
        "fact_count",
        "facts_text",
    )


def artifact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema violations for each artifact."""
    return artifacts.violations(_load_latest_artifacts(spark, data_dir))


def artifact_evidence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each passage quoted by an artifact appears in the cited filing, another filing, or none."""
    return evidence.verify_evidence(
        _load_latest_artifacts(spark, data_dir), Tables(spark, data_dir)["source_files"]
    )


def offense_level_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artifact's calculation steps and whether they reconcile with the total."""
    return artifacts.extract_calculation_steps(_load_latest_artifacts(spark, data_dir))


def artifact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artifact with its empty fields removed."""
    return artifacts.compact_artifacts(_load_latest_artifacts(spark, data_dir))


def review_artifact_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each docket's generation outcome for the current version. Previews ``jobs.generate_artifacts``."""
    tables = Tables(spark, data_dir)
    results = generation.generate_review_artifacts(
        tables["source_files"], tables["agent_traces"], tables[ARTIFACTS]
    )
    fields = generation.artifact_fields()
    return results.withColumns(fields).select(
        "docket_id", "outcome", *fields, "in_dataset"
    )


def review_case_facts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of refreshing the current artifacts' case facts. Previews ``jobs.refresh_case_facts``."""
    tables = Tables(spark, data_dir)
    results = generation.refresh_facts(tables[ARTIFACTS], tables["agent_traces"])
    return results.select(
        "docket_id", "outcome", "facts_before", "facts_after", "verdict", "facts_text"
    )


def review_dataset_upsert(
    spark: SparkSession, data_dir: str, run_at: str = AS_OF
) -> DataFrame:
    """Return the dataset after merging all eligible artifacts. Previews ``jobs.upsert_dataset``."""
    tables = Tables(spark, data_dir)
    merged = merge_cases(
        tables[DATASET],
        screen_artifacts(artifacts.get_latest_artifacts(tables[ARTIFACTS])),
        run_at,
    )
    return merged.select(
        "docket_id",
        version().alias("review_version"),
        "action",
        "generated_at_utc",
        "updated_at_utc",
        "input_case_facts_text",
        "input_case_fact_count",
        "ground_truth_offense_level",
        *_APPROVAL_COLUMNS,
    )


def review_decisions_sync(
    spark: SparkSession, data_dir: str, run_at: str = AS_OF
) -> DataFrame:
    """Return the current version's approvals after replaying its decisions. Previews ``jobs.sync_decisions``."""
    tables = Tables(spark, data_dir)
    verdicts = get_completed_verdicts(tables[DECISIONS], CURRENT_VERSION, run_at)
    synced = apply_verdicts(
        tables[DATASET].filter(version() == CURRENT_VERSION), verdicts
    )
    return synced.selectExpr(
        "docket_id",
        "matched as synced",
        *_APPROVAL_COLUMNS,
        "reviewed_at_utc",
        "updated_at_utc",
    )


def review_approvals_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current decisions after copying the previous version's approvals. Previews ``jobs.copy_approvals``."""
    tables = Tables(spark, data_dir)
    decisions = tables[DECISIONS]
    copies = build_approval_copies(
        decisions, tables[DATASET], CURRENT_VERSION - 1, CURRENT_VERSION
    )
    current = decisions.filter(version() == CURRENT_VERSION)
    return upsert_rows(
        current.withColumn("copied", lit(False)), copies.withColumn("copied", lit(True))
    ).select(
        "docket_id",
        "copied",
        "reviewer_name",
        "claim_status",
        "claim_token",
        "review_decision",
        "updated_at_utc",
        "review_notes",
        "verification_json",
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version's reviewable artifacts with their claim state."""
    tables = Tables(spark, data_dir)
    return queue.review_queue(tables[ARTIFACTS], tables[DECISIONS]).drop(
        "review_notes", "verification_json"
    )


def review_claim_assignment(
    spark: SparkSession, data_dir: str, run_at: str = AS_OF
) -> DataFrame:
    """Return the docket assigned to each waiting reviewer. Previews ``jobs.assign_claims``."""
    tables = Tables(spark, data_dir)
    calls = tables["service_calls"].filter("tool = 'claim_next'")
    return queue.assign_claims(
        calls, queue.review_queue(tables[ARTIFACTS], tables[DECISIONS]), run_at
    )


def approved_release_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approved-only dataset. Previews ``jobs.publish_release``."""
    tables = Tables(spark, data_dir)
    return release.approved_release(tables[DECISIONS], tables[DATASET])


def approved_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release status of each approved docket. ``jobs.publish_release`` reports the totals."""
    tables = Tables(spark, data_dir)
    return release.build_release_audit(tables[DECISIONS], tables[DATASET])


def release_review_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published release files as review dataset rows. ``jobs.load_releases`` registers them as views."""
    files = Tables(spark, data_dir)["source_files"]
    return released_files.build_review_view(
        released_files.read_released_cases(files),
        released_files.read_released_years(files),
    )


def release_batch_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and columns missing from published batches."""
    return released_files.batch_faults(Tables(spark, data_dir)["source_files"])
