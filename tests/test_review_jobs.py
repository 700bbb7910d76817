"""Tests for the jobs that modify the review store, covering persisted state and idempotency."""

import json

import pytest

from casewright.evaluation.sentencing_cases import load_review_cases
from casewright.review import jobs, sql as review_sql
from casewright.review.store import ARTIFACTS, DATASET, DECISIONS, summarize_table
from casewright.sources.layouts import TABLE_SCHEMAS, SourceError
from casewright.sources.tables import Tables
from casewright.sources.versioned import VersionedTable
from tests.brute_force import review
from tests.brute_force.basics import group_rows_by
from tests.brute_force.review import RUN_AT
from tests.odd_rows import minutes
from tests.support import (
    assert_same_rows,
    read_report_rows,
    collect_rows,
    create_table_df,
)

APPROVAL_COLUMNS = ["docket_id", "approved", "review_decision", "approved_by"]


def stored(tables, table_name, condition="true"):
    return collect_rows(tables[table_name].filter(condition))


def test_migration_adds_only_missing_columns_and_preserves_rows(
    spark, tmp_path, output
):
    tables = Tables(spark, store=str(tmp_path / "store"))
    legacy_schema = "DOCKET_ID string, claim_status string, review_decision string, own_remark string"
    tables.stored(DECISIONS).commit(
        spark.createDataFrame([("1", "completed", "approved", "keep")], legacy_schema)
    )
    spark.createDataFrame(
        [(4, "2")], "Review_Version int, docket_id string"
    ).write.parquet(f"{tmp_path}/new/{DECISIONS}.parquet")
    added_columns = jobs.migrate_store(tables, output, append_from=f"{tmp_path}/new")[
        "added_columns"
    ]
    assert added_columns[DATASET] == TABLE_SCHEMAS[DATASET].schema.names
    assert len(added_columns[DECISIONS]) == 7
    assert tables.as_found(ARTIFACTS).schema == TABLE_SCHEMAS[ARTIFACTS].schema
    actual = sorted(
        row[1:]
        for row in summarize_table(tables.as_found(DECISIONS), DECISIONS).collect()
    )
    assert actual == [(0, 1, 1, 1, 11), (4, 1, 1, 0, 11)]
    assert [
        row["own_remark"] for row in stored(tables, DECISIONS, "docket_id = '1'")
    ] == ["keep"]
    versions = tables.stored(DECISIONS).versions()
    assert not any(jobs.migrate_store(tables, output)["added_columns"].values())
    assert tables.stored(DECISIONS).versions() == versions


def test_generate_artifacts_persists_results_and_skips_existing_on_rerun(
    tables, output, data
):
    outcomes = group_rows_by(review.review_artifact_generation(data), "outcome")
    summary = jobs.generate_artifacts(tables, output, run_at=RUN_AT)
    assert {name: summary[name] for name in outcomes} == {
        name: len(rows) for name, rows in outcomes.items()
    }
    new_rows_filter = (
        f"updated_at_utc = '{RUN_AT}' and review_version = 4 and guideline_year = 2024"
    )
    assert_same_rows(
        stored(tables, ARTIFACTS, new_rows_filter),
        outcomes["generated"],
        ["docket_id", "queue_label", "case_facts_count"],
    )
    cases = {row["docket_id"]: row for row in stored(tables, DATASET, new_rows_filter)}
    assert set(cases) == {
        row["docket_id"] for row in outcomes["generated"] if row["in_dataset"]
    }
    assert len(cases) == summary["included"]
    assert json.loads(cases["78"]["input_case_facts_json"]) == ["Fresh"]
    rerun = jobs.generate_artifacts(tables, output)
    assert (rerun["generated"], rerun["skipped_existing"]) == (
        0,
        summary["generated"] + summary["skipped_existing"],
    )
    assert (
        jobs.generate_artifacts(
            tables, output, dockets=["78", "80"], limit=1, overwrite=True
        )["generated"]
        == 1
    )
    assert tables[ARTIFACTS].count() == len(data[ARTIFACTS]) + summary["generated"]


def test_refresh_replaces_only_case_facts(odd_tables, output):
    other_rows_filter = "not (docket_id = '77' and review_version <=> 4)"
    before = stored(
        odd_tables, ARTIFACTS, f"not {other_rows_filter} and updated_at_utc = 'b'"
    )
    other_rows = stored(odd_tables, ARTIFACTS, other_rows_filter)
    assert jobs.refresh_case_facts(odd_tables, output)["refreshed"] == 1
    (after,) = stored(odd_tables, ARTIFACTS, f"not {other_rows_filter}")
    assert json.loads(after["artifact_json"]) == json.loads(
        before[0]["artifact_json"]
    ) | {"case_facts": []}
    assert_same_rows(stored(odd_tables, ARTIFACTS, other_rows_filter), other_rows)


def test_upsert_dataset_is_idempotent(tables, output, data):
    jobs.upsert_dataset(tables, output, run_at=RUN_AT)
    first_run_rows = stored(tables, DATASET)
    assert_same_rows(
        first_run_rows,
        review.review_dataset_upsert(data),
        [*APPROVAL_COLUMNS, "generated_at_utc", "input_case_facts_text"],
    )
    assert jobs.upsert_dataset(tables, output, run_at=RUN_AT)["inserted"] == 0
    assert_same_rows(stored(tables, DATASET), first_run_rows)


def test_sync_decisions_updates_only_target_version_and_respects_dry_run(
    tables, output, sql, data
):
    with pytest.raises(ValueError, match="negative"):
        jobs.sync_decisions(tables, output, review_version=-1)
    assert jobs.sync_decisions(tables, output, dry_run=True)["decisions_replayed"]
    assert not tables.stored(DATASET).versions()
    jobs.sync_decisions(tables, output, run_at=RUN_AT)
    assert_same_rows(
        stored(tables, DATASET, "review_version = 4"),
        sql(review_sql.SYNCED_DECISIONS).to_pylist(),
        APPROVAL_COLUMNS,
    )
    assert_same_rows(
        stored(tables, DATASET, "not review_version <=> 4"),
        [row for row in data[DATASET] if row["review_version"] != 4],
    )


def test_copy_approvals_updates_decisions_and_dataset(odd_tables, output):
    with pytest.raises(ValueError, match="different versions"):
        jobs.copy_approvals(odd_tables, output, from_version=4, to_version=4)
    assert (
        jobs.copy_approvals(odd_tables, output, from_version=3, to_version=4)["copied"]
        == 2
    )
    first_run_rows = stored(odd_tables, DECISIONS)
    assert sorted(
        row["docket_id"]
        for row in first_run_rows
        if row["claim_token"] == "copied_approval"
    ) == ["77", "78"]
    approved = stored(odd_tables, DATASET, "approved")
    actual = {
        (row["docket_id"], row["review_version"], row["approved_by"])
        for row in approved
    }
    assert actual == {(docket, 4, "anonymous_reviewer") for docket in ("77", "78")}
    jobs.copy_approvals(odd_tables, output, from_version=3, to_version=4)
    assert_same_rows(stored(odd_tables, DECISIONS), first_run_rows)


def test_assigned_claims_are_persisted_and_retained_on_rerun(tables, output):
    first_run = jobs.assign_claims(tables, output, run_at=RUN_AT)
    rerun = jobs.assign_claims(tables, output, run_at="2025-03-01T00:45:00+00:00")
    assert first_run["assigned"]
    assert first_run["unidentified_calls"]
    assert rerun["kept"] == first_run["kept"] + first_run["assigned"]
    assert_same_rows(
        read_report_rows(rerun, "assignments"),
        read_report_rows(first_run, "assignments"),
        ["claim_token", "docket_id"],
    )


def test_interrupted_replay_resumes_without_reapplying_calls(
    odd_tables, output, monkeypatch
):
    original_commit = VersionedTable.commit

    def fail_on_decisions_commit(table, *args, **kwargs):
        if table.path.endswith(DECISIONS):
            raise InterruptedError
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", fail_on_decisions_commit)
        jobs.replay_calls(odd_tables, output)
    summary = jobs.replay_calls(odd_tables, output)
    assert [summary[outcome] for outcome in ("applied", "refused", "invalid")] == [
        7,
        4,
        2,
    ]
    leases = {
        row["docket_id"]: (row["claim_status"], row["claim_token"])
        for row in stored(odd_tables, DECISIONS, "docket_id like '9%'")
    }
    assert leases == {
        "900": ("claimed", "b"),
        "901": ("available", ""),
        "902": ("claimed", "b"),
    }
    actual = {
        tuple(map(row.get, APPROVAL_COLUMNS))
        for row in stored(odd_tables, DATASET, "docket_id = '79'")
    }
    assert actual == {("79", False, "Rejected", "Bo")}
    assert jobs.replay_calls(odd_tables, output)["applied"] == 0
    assert len(odd_tables.stored(DECISIONS).versions()) == 1


def test_publish_release_needs_only_required_columns_and_reports_missing_dockets(
    odd_tables, output
):
    dataset_df = odd_tables[DATASET]
    odd_tables.sources[DATASET] = dataset_df.select("docket_id")
    with pytest.raises(
        SourceError, match="input_case_facts_text, ground_truth_offense_level"
    ):
        jobs.publish_release(odd_tables, output)
    odd_tables.sources[DATASET] = dataset_df.select(*TABLE_SCHEMAS[DATASET].required)
    summary = jobs.publish_release(odd_tables, output, dry_run=True)
    actual = [
        summary[name]
        for name in ("approved", "released", "missing", "usable_rows", "duplicate_rows")
    ]
    assert actual == [3, 2, 1, 8, 6]
    assert read_report_rows(summary, "missing_dockets") == [{"docket_id": "78"}]
    assert "approved_release" not in odd_tables
    jobs.publish_release(odd_tables, output)
    actual = stored(odd_tables, "approved_release", "docket_id = '77'")
    assert actual == [{"docket_id": "77", "input": "oldest", "output": 4}]


def test_published_release_views_can_be_used_as_evaluation_sources(odd_tables, output):
    assert jobs.load_releases(odd_tables, output)["batch_faults"] == 3
    odd_tables.sources |= {
        DATASET: "release_review_dataset",
        "docket_lookups": "release_case_source",
    }
    assert [row["approved"] for row in stored(odd_tables, DATASET)] == [True, True]
    cases_df = load_review_cases(odd_tables).select(
        "docket_id", "expected_level", "case_year", "supported_year"
    )
    assert sorted(cases_df.collect()) == [
        ("1", "7", 2019, True),
        ("4", "4", 2020, False),
    ]


def test_claim_preserves_draft_and_release_clears_it(spark, tmp_path, output):
    draft = {
        "review_version": 4,
        "claim_status": "available",
        "review_notes": "half done",
        "verification_json": "{}",
    }
    base_call = {"review_version": 4, "reviewer_name": "name", "claim_token": "token"}
    steps = [("1", "claim"), ("2", "release"), ("2", "claim")]
    rows = {
        DECISIONS: [draft | {"docket_id": docket} for docket in "12"],
        "service_calls": [
            base_call
            | {"call_id": n, "called_at": minutes(n), "docket_id": docket, "tool": tool}
            for n, (docket, tool) in enumerate(steps)
        ],
    }
    tables = Tables(
        spark,
        store=str(tmp_path),
        sources={name: create_table_df(spark, name, rows[name]) for name in rows},
    )
    jobs.replay_calls(tables, output)
    decisions_df = tables[DECISIONS].select(
        "docket_id", "claim_status", "review_notes", "verification_json"
    )
    assert sorted(decisions_df.collect()) == [
        ("1", "claimed", "half done", "{}"),
        ("2", "claimed", "", ""),
    ]


def test_submit_reviews_persists_notes_and_approvals_idempotently(
    spark, tmp_path, output
):
    submission = {
        "docket_id": " 1 ",
        "reviewer_name": "name",
        "review_decision": "Approved",
        "called_at": minutes(0),
    }
    overrides = [
        {"review_decision": "rejected"},
        {"review_notes": "checked", "verification_json": '{ "steps": 2 }'},
        {"docket_id": "2", "verification_json": "[1]"},
        {"reviewer_name": " "},
    ]
    rows = {
        DATASET: [{"docket_id": "1"}],
        "review_submissions": [
            submission | {"call_id": n} | override
            for n, override in enumerate(overrides)
        ],
    }
    tables = Tables(
        spark,
        store=str(tmp_path),
        sources={name: create_table_df(spark, name, rows[name]) for name in rows},
    )
    assert jobs.submit_reviews(tables, output)["unattributed"] == 1
    decisions = stored(tables, DECISIONS)
    actual = {
        row["docket_id"]: (row["review_notes"], row["verification_json"])
        for row in decisions
    }
    assert actual == {"1": ("checked", '{ "steps": 2 }'), "2": ("", "{}")}
    assert tables[DATASET].select(*APPROVAL_COLUMNS).collect() == [
        ("1", True, "Approved", "name")
    ]
    jobs.submit_reviews(tables, output)
    assert_same_rows(stored(tables, DECISIONS), decisions)
