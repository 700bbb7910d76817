"""Jobs that write to the review store.

Each table commit is atomic. A job that updates two tables commits the one it uses to detect completed work last,
so a run interrupted between the commits can safely be retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from casewright.functions.times import now_text
from casewright.operators.merge import MERGE_ACTIONS
from casewright.plans.concurrency import run_concurrently
from casewright.plans.lineage import checkpoint_frame
from casewright.review import (
    generation,
    leases,
    queue,
    release,
    released_files,
    submissions,
)
from casewright.review.artifacts import get_latest_artifacts
from casewright.review.dataset import apply_verdicts, merge_cases
from casewright.review.decisions import get_completed_verdicts, build_approval_copies
from casewright.review.screening import screen_artifacts
from casewright.review.store import (
    ARTIFACTS,
    CURRENT_VERSION,
    DATASET,
    DECISIONS,
    REVIEW_TABLES,
)
from casewright.review.store import validate_version, migrate_table, upsert_rows
from casewright.sources.logs import get_distinct_calls
from casewright.sources.reports import RunReport, Summary, count_by_value
from casewright.sources.tables import Tables


def migrate_store(
    tables: Tables, output: str, *, append_from: str | None = None
) -> Summary:
    """Create missing review tables and add missing columns, then append rows from ``append_from`` if given."""
    source_tables = Tables(tables.spark, append_from)

    def migrate(name: str) -> list[str]:
        return migrate_table(
            tables,
            name,
            source_tables.as_found(name) if name in source_tables else None,
        )

    added_columns = run_concurrently(tables.spark, REVIEW_TABLES, migrate)
    return RunReport(tables, output, "migrate-store").finish(
        added_columns=added_columns, appended=source_tables.origins
    )


def _store_artifacts(
    tables: Tables, artifacts: DataFrame, run_id: str, run_at: str
) -> None:
    artifacts = artifacts.withColumn("source_run_id", lit(run_id))
    tables.stored(DATASET).commit(
        merge_cases(tables.or_empty(DATASET), artifacts, run_at).drop("action")
    )
    tables.stored(ARTIFACTS).commit(
        upsert_rows(
            tables[ARTIFACTS], generation.build_artifact_rows(artifacts, run_at)
        )
    )


def _store_verdicts(tables: Tables, verdicts: DataFrame) -> None:
    tables.stored(DATASET).commit(
        apply_verdicts(tables.or_empty(DATASET), verdicts).drop("matched")
    )


def generate_artifacts(
    tables: Tables,
    output: str,
    *,
    review_version: int = CURRENT_VERSION,
    guideline_year: int = generation.GUIDELINE_YEAR,
    dockets: Sequence[str] = (),
    limit: int | None = None,
    overwrite: bool = False,
    run_at: str | None = None,
) -> Summary:
    """Generate missing artifacts for dockets with responses from both stages; merge eligible ones into the dataset."""
    validate_version(review_version)
    report = RunReport(tables, output, "generate-artifacts")
    run_concurrently(
        tables.spark, REVIEW_TABLES, lambda name: migrate_table(tables, name)
    )
    generation_plan = generation.generate_review_artifacts(
        tables["source_files"],
        tables["agent_traces"],
        tables[ARTIFACTS],
        review_version=review_version,
        guideline_year=guideline_year,
        dockets=dockets,
        limit=limit,
        overwrite=overwrite,
    )
    results = checkpoint_frame(generation_plan)
    outcome_counts = count_by_value(results, "outcome", generation.OUTCOMES)
    if outcome_counts["generated"]:
        _store_artifacts(
            tables,
            results.filter("outcome = 'generated'"),
            report.run_id,
            run_at or now_text(),
        )
    return report.finish(
        discovered=report.add_rows(
            "dockets", results.select("docket_id", "outcome", "in_dataset")
        ),
        **outcome_counts,
        included=results.filter("in_dataset").count(),
    )


def refresh_case_facts(
    tables: Tables,
    output: str,
    *,
    review_version: int = CURRENT_VERSION,
    run_at: str | None = None,
) -> Summary:
    """Update the case facts of a version's artifacts from newer second-stage responses; skip dockets without one."""
    report = RunReport(tables, output, "refresh-case-facts")
    results = checkpoint_frame(
        generation.refresh_facts(
            tables[ARTIFACTS], tables["agent_traces"], validate_version(review_version)
        )
    )
    _store_artifacts(
        tables,
        results.filter("outcome = 'refreshed'"),
        report.run_id,
        run_at or now_text(),
    )
    return report.finish(
        **count_by_value(results, "outcome", generation.REFRESH_OUTCOMES)
    )


def upsert_dataset(
    tables: Tables, output: str, *, run_at: str | None = None
) -> Summary:
    """Screen all stored artifacts and merge the eligible ones into the dataset, preserving existing approvals."""
    cases = screen_artifacts(get_latest_artifacts(tables[ARTIFACTS]))
    merged = checkpoint_frame(
        merge_cases(tables.or_empty(DATASET), cases, run_at or now_text())
    )
    tables.stored(DATASET).commit(merged.drop("action"))
    return RunReport(tables, output, "upsert-dataset").finish(
        **count_by_value(merged, "action", MERGE_ACTIONS)
    )


def sync_decisions(
    tables: Tables,
    output: str,
    *,
    review_version: int = CURRENT_VERSION,
    dry_run: bool = False,
    run_at: str | None = None,
) -> Summary:
    """Update the dataset's approval columns from a version's completed decisions. A dry run only counts them."""
    verdicts = get_completed_verdicts(
        tables[DECISIONS], review_version, run_at or now_text()
    )
    summary = {
        "review_version": review_version,
        "decisions_replayed": verdicts.count(),
        "dry_run": dry_run,
    }
    if dry_run:
        return summary
    _store_verdicts(tables, verdicts)
    return RunReport(tables, output, "sync-decisions").finish(**summary)


def copy_approvals(
    tables: Tables,
    output: str,
    *,
    from_version: int,
    to_version: int,
    run_at: str | None = None,
) -> Summary:
    """Copy approvals from one review version to another in both the decisions table and the dataset."""
    copies = checkpoint_frame(
        build_approval_copies(
            tables[DECISIONS], tables[DATASET], from_version, to_version
        )
    )
    _store_verdicts(tables, copies.withColumn("decided_at", lit(run_at or now_text())))
    tables.stored(DECISIONS).commit(upsert_rows(tables[DECISIONS], copies))
    report = RunReport(tables, output, "copy-approvals")
    return report.finish(
        from_version=from_version, to_version=to_version, copied=copies.count()
    )


def assign_claims(
    tables: Tables,
    output: str,
    *,
    review_version: int = CURRENT_VERSION,
    lease_minutes: int = leases.LEASE_MINUTES,
    run_at: str | None = None,
) -> Summary:
    """Assign dockets to waiting reviewers and record the claims. Report calls missing a reviewer name or token."""
    report = RunReport(tables, output, "assign-claims")
    now = run_at or now_text()
    calls = get_distinct_calls(tables["service_calls"], "claim_next")
    decisions = tables.or_empty(DECISIONS)
    queued = queue.review_queue(
        tables[ARTIFACTS], decisions, validate_version(review_version)
    )
    assignments = checkpoint_frame(
        queue.assign_claims(calls, queued, now, lease_minutes)
    )
    tables.stored(DECISIONS).commit(
        upsert_rows(
            decisions, queue.build_claim_rows(assignments, queued, review_version, now)
        )
    )
    report.add_rows("assignments", assignments)
    unidentified = calls.filter(~queue.has_reviewer_and_token()).select(
        "call_id", "reviewer_name", "claim_token"
    )
    return report.finish(
        **count_by_value(assignments, "status", ("kept", "assigned", "none")),
        unidentified_calls=report.add_rows("unidentified_calls", unidentified),
    )


def replay_calls(
    tables: Tables, output: str, *, lease_minutes: int = leases.LEASE_MINUTES
) -> Summary:
    """Apply the logged claim, release and submit calls that have not been processed yet.

    Call outcomes are committed atomically with the resulting decisions, so no call is applied twice.
    """
    report = RunReport(tables, output, "replay-calls")
    table = tables.stored(DECISIONS)
    calls = leases.lease_calls(
        get_distinct_calls(tables["service_calls"], *leases.LEASE_TOOLS)
    )
    pending = calls.join(
        table.read(calls.select("call_id").schema, "calls"), "call_id", "left_anti"
    )
    decisions = tables.or_empty(DECISIONS)
    outcomes = checkpoint_frame(leases.call_outcomes(pending, decisions, lease_minutes))
    applied = outcomes.filter("outcome = 'applied'")
    if not outcomes.isEmpty():
        _store_verdicts(tables, leases.last_calls(applied.filter("tool = 'submit'")))
        updated_decisions = upsert_rows(
            decisions, leases.decision_rows(applied, decisions)
        )
        table.commit(updated_decisions, calls=outcomes.select("call_id", "outcome"))
    report.add_rows("outcomes", outcomes.select("call_id", "outcome"))
    return report.finish(
        **count_by_value(outcomes, "outcome", ("applied", "refused", "invalid"))
    )


def submit_reviews(tables: Tables, output: str) -> Summary:
    """Store the decisions in ``review_submissions`` with their notes and payloads, and update dataset approvals.

    Submissions missing a docket or reviewer are reported and skipped.
    """
    report = RunReport(tables, output, "submit-reviews")
    raw_submissions = tables["review_submissions"]
    submitted = checkpoint_frame(submissions.build_submitted_decisions(raw_submissions))
    _store_verdicts(tables, submitted)
    decisions = submissions.merge_submitted_decisions(
        tables.or_empty(DECISIONS), submitted
    )
    tables.stored(DECISIONS).commit(decisions.drop("submitted"))
    unattributed = raw_submissions.filter(
        ~submissions.has_docket_and_reviewer()
    ).select("call_id", "docket_id", "reviewer_name")
    return report.finish(
        decided=submitted.count(),
        unattributed=report.add_rows("unattributed", unattributed),
    )


def publish_release(
    tables: Tables,
    output: str,
    *,
    target: str = "approved_release",
    to_catalog: bool = False,
    dry_run: bool = False,
) -> Summary:
    """Overwrite the target table with the approved cases and audit them. A dry run writes only the audit.

    The target is a table in the store. With ``to_catalog``, it is registered under the same name in the session catalog.
    """
    report = RunReport(tables, output, "publish-release")
    decisions = tables[DECISIONS]
    dataset = tables[DATASET]
    if not dry_run:
        tables.stored(target).commit(release.approved_release(decisions, dataset))
        if to_catalog:
            tables.stored(target).expose(target)
    audit = checkpoint_frame(release.build_release_audit(decisions, dataset))
    totals = audit.selectExpr(
        "count(*) as approved",
        "count_if(status = 'released') as released",
        "coalesce(sum(usable_rows), 0) as usable_rows",
        "coalesce(sum(duplicate_rows), 0) as duplicate_rows",
    ).first()
    missing = (
        audit.filter("status != 'released'").select("docket_id").orderBy("docket_id")
    )
    return report.finish(
        target=target,
        dry_run=dry_run,
        **totals.asDict(),
        missing=report.add_rows("missing_dockets", missing),
    )


def load_releases(tables: Tables, output: str) -> Summary:
    """Load the published release files as views, export them to Parquet, and report invalid batches."""
    report = RunReport(tables, output, "load-releases")
    files = tables["source_files"]
    views = released_files.register_release_views(files)
    return report.finish(
        rows={
            name: report.add_rows(name, view, "parquet") for name, view in views.items()
        },
        batch_faults=report.add_rows(
            "batch_faults", released_files.batch_faults(files)
        ),
    )
