"""Tests for the evaluation jobs that score recorded runs."""

import json
from pathlib import Path
from statistics import fmean

import pytest

from casewright.evaluation import jobs, sql as evaluation_sql
from casewright.evaluation.case_sources import case_source
from casewright.evaluation.sentencing_cases import select_cases, normalise_cases
from casewright.sources.layouts import SourceError
from tests.support import assert_same_rows, read_report_rows


def test_evaluate_coding_writes_all_results(tables, output, sql):
    expected = sql(evaluation_sql.CODING_SCORES)
    summary = jobs.evaluate_coding(tables, output)
    assert_same_rows(
        read_report_rows(summary, "rows"), expected.to_pylist(), expected.column_names
    )
    assert_same_rows(
        read_report_rows(summary, "run_summaries"),
        sql(evaluation_sql.CODING_RUN_SUMMARIES).to_pylist(),
    )
    assert summary["means"]["recall"] == pytest.approx(
        fmean(expected["recall"].to_pylist())
    )
    assert len(read_report_rows(summary, "scorer_results")) == 4 * expected.num_rows
    assert "odd-06" in [
        row["trace_id"] for row in read_report_rows(summary, "traces_without_case")
    ]


def test_evaluate_sentencing_accepts_both_case_schemas(odd_tables, output):
    spark = odd_tables.spark
    lookups_df = odd_tables["docket_lookups"]
    with pytest.raises(SourceError, match="lacks case_year, .* lacks input, output"):
        normalise_cases(spark.range(1).toDF("docket_id"), lookups_df)
    summary = jobs.evaluate_sentencing(odd_tables, output, year=2019)
    assert (
        summary["rows"],
        summary["traces_without_case"],
        summary["means"]["exact_match"],
    ) == (1, 1, 1.0)
    odd_tables.sources["sentencing_cases"] = spark.createDataFrame(
        [(77, "facts", 12)], "docket_id int, input string, output int"
    )
    assert jobs.evaluate_sentencing(odd_tables, output)["means"] == {
        "exact_match": 0.0,
        "non_empty": 1.0,
    }


def test_case_source_returns_null_fields_without_acceptance_source(odd_tables):
    cases = case_source(
        odd_tables["docket_lookups"].filter("origin = 'strict' and case_year = 2019")
    ).collect()
    assert {
        (row.acceptance_of_responsibility, row.classification_status) for row in cases
    } == {(None, None)}


def test_requested_dockets_override_limit_and_must_exist(spark):
    cases_df = spark.range(5).selectExpr(
        "string(id) as docket_id", "id > 1 as supported_year"
    )
    actual = dict(
        select_cases(cases_df, ["3", " 0", "3"], limit=1)
        .select("docket_id", "requested_at")
        .collect()
    )
    assert actual == {"3": 1, "0": 2}
    actual = sorted(
        row.docket_id
        for row in select_cases(cases_df, limit=2, supported_years_only=True).collect()
    )
    assert actual == ["2", "3"]
    with pytest.raises(SourceError, match="dockets: 9, 8"):
        select_cases(cases_df, ["9", "1", "8"])


def test_labels_do_not_leak_into_model_inputs(odd_tables, output):
    summary = jobs.evaluate_review_dataset(odd_tables, output, dockets=["78", "77"])
    assert summary["years"] == {"matched": 1, "mapped": 0, "ambiguous": 1, "missing": 0}
    assert summary["means"]["exact_match"] == 0.5
    (case,) = [
        case for case in read_report_rows(summary, "cases") if case["docket_id"] == "77"
    ]
    assert case["expectations"] == {"expected_level": "6"}
    assert set(case["inputs"]) == {
        "input_case_facts_text",
        "case_year",
        "edition",
        "prompt_context",
    }


def test_compare_baselines_does_not_require_tables_for_skipped_domains(
    odd_tables, output
):
    with pytest.raises(ValueError, match="Unknown experiments: guessing"):
        jobs.compare_baselines(
            odd_tables, output, experiments=["coding_rag", "guessing"]
        )
    del odd_tables.sources["diagnoses"]
    summary = jobs.compare_baselines(odd_tables, output, skip_domains=["coding"])
    assert list(summary["results"]) == ["sentencing_rag", "sentencing_tools"]
    assert (
        json.loads(Path(summary["report"], "sentencing_rag.json").read_text())[
            "exact_match_rate"
        ]
        == 0.5
    )


def test_rank_prompt_variants_writes_screening_and_final_rankings(tables, output, sql):
    summary = jobs.rank_prompt_variants(tables, output)
    expected = sql(evaluation_sql.VARIANT_RANKING).to_pylist()
    assert_same_rows(read_report_rows(summary, "final_ranking"), expected)
    assert_same_rows(
        read_report_rows(summary, "screening_ranking"),
        expected,
        ["run_id", "prompt_variant", "stage1_rank"],
    )
