"""Tests for the agent loop, baseline jobs and trained models. All models and conversations are synthetic."""

import json

import pytest
from pyspark.sql.functions import expr

from casewright.baselines import jobs, trained
from casewright.lookups.terms import list_terms
from casewright.sources.layouts import SourceError
from casewright.sources.tables import Tables
from casewright.traces.records import messages
from casewright.traces.runs import compute_retry_outcomes
from tests.support import (
    assert_same_rows,
    read_report_rows,
    collect_rows,
    create_table_df,
)


@pytest.fixture
def coding_tables(spark):
    """Provide five duplicated admissions whose note text is their ICD code, and an index of 2-dimensional vectors."""
    cases = [
        {
            "hadm_id": n,
            "subject_id": 1,
            "note_id": "n",
            "input_text": f"A{n}",
            "output_icd_codes": [f"A{n}"],
        }
        for n in range(5)
    ]
    base_chunk = {
        "index_name": "small",
        "source_type": "tabular",
        "source_path": "p",
        "text": "no shared word",
    }
    chunks = [
        base_chunk | {"chunk_id": str(n), "code": f"A{n}", "content_vector": [n, 1]}
        for n in range(5)
    ]
    rows_by_table = {"coding_cases": cases * 2, "search_chunks": chunks}
    return Tables(
        spark,
        sources={
            name: create_table_df(spark, name, rows)
            for name, rows in rows_by_table.items()
        },
    )


def test_coding_predictor_receives_context_and_gets_four_attempts(odd_tables, output):
    attempts = []

    def predict(case):
        if not case["note"].strip():
            return ValueError("blank")
        attempts.append(case)
        assert case["context"].startswith("[1] source=ussg | year=2019 | score=0.0")
        assert case["hits"]
        return ["q1.1", "Q11", None] if len(attempts) == 4 else OSError("busy")

    summary = jobs.run_coding_rag(
        odd_tables,
        output,
        predictor=lambda cases: [predict(case) for case in cases],
        k=2,
    )
    results_by_admission = {
        row["hadm_id"]: (row["error"], row["predicted_codes"], len(row["chunk_ids"]))
        for row in read_report_rows(summary, "rows")
    }
    assert results_by_admission == {
        1: (None, ["Q11"], 2),
        3: ("ValueError: blank", [], 0),
    }
    assert summary["means"] == {
        "precision": 0.5,
        "recall": 0.25,
        "exact_match": 0.0,
        "primary_correct": 0.5,
    }


def test_codes_requested_cases_with_any_embedding_dimension(coding_tables, output):
    options = {"k": 1, "embedder": lambda notes: [[int(note[1]), 1] for note in notes]}
    summary = jobs.run_coding_rag(
        coding_tables,
        output,
        cases=["3:1:n", " 1 : 1 : n", "3:1:n"],
        sample=1,
        **options,
    )
    assert sorted(
        row["predicted_codes"] for row in read_report_rows(summary, "rows")
    ) == [["A1"], ["A3"]]
    with pytest.raises(SourceError, match="9:1:n, junk"):
        jobs.run_coding_rag(coding_tables, output, cases=["junk", "3:1:n", "9:1:n"])


def test_step_limit_is_an_error_only_for_browsing_agents(odd_tables, output):
    search_summary = jobs.run_coding_agent(
        odd_tables, output, max_steps=1, sample=1, key_order=True
    )
    actual = [
        (row["hadm_id"], row["state"], row["status"])
        for row in read_report_rows(search_summary, "rows")
    ]
    assert actual == [(1, "STEP_LIMIT", "ok")]
    browse_summary = jobs.run_sentencing_agent(
        odd_tables, output, browse=True, max_steps=1, dockets=["77"]
    )
    assert [
        (row["state"], row["status"])
        for row in read_report_rows(browse_summary, "rows")
    ] == [("STEP_LIMIT", "error")]
    message_rows = (
        messages(odd_tables.spark.read.parquet(browse_summary["traces"]))
        .orderBy("position")
        .collect()
    )
    assert [(row.message_type, row.tool_call_count) for row in message_rows] == [
        ("system", 0),
        ("user", 0),
        ("assistant", 1),
    ]


def test_sentencing_predictor_is_pluggable(odd_tables, output):
    summary = jobs.run_sentencing_rag(
        odd_tables,
        output,
        predictor=lambda cases: [" 12.0"] * len(cases),
        embedder=lambda texts: [[1] * 32] * len(texts),
        year=2019,
    )
    assert [
        (row["chunk_ids"], row["exact_match"])
        for row in read_report_rows(summary, "rows")
    ] == [(["odd-a", "odd-b"], True)]


def test_code_model_outperforms_constant_baseline_on_held_out_admissions(
    spark, samples, output
):
    scores = jobs.train_code_model(Tables(spark, str(samples / "sf0.01")), output)[
        "test_scores"
    ]
    assert scores["model"]["f1"] >= scores["constant"]["f1"] + 0.05


def test_level_model_outperforms_median_baseline_on_held_out_dockets(
    spark, samples, output
):
    scores = jobs.train_level_model(Tables(spark, str(samples / "sf0.1")), output)[
        "test_scores"
    ]
    assert (
        scores["model"]["mean_absolute_error"]
        <= 0.6 * scores["constant"]["mean_absolute_error"]
    )


def test_predictions_are_independent_of_test_labels_and_row_order(tables):
    note_cases_df = trained.build_note_cases(
        tables["discharge_notes"], tables["diagnoses"]
    )
    level_cases_df = trained.build_level_cases(tables["review_dataset"])
    for predict, cases_df, label_col, wrong_label_expr in (
        (trained.predict_codes, note_cases_df, "expected_codes", "array('X')"),
        (trained.predict_levels, level_cases_df, "expected_level", "1"),
    ):
        relabelled_df = cases_df.withColumn(
            label_col, expr(f"if(split = 'test', {wrong_label_expr}, {label_col})")
        ).repartition(3)
        assert_same_rows(
            collect_rows(predict(relabelled_df).drop(label_col)),
            collect_rows(predict(cases_df)),
        )


def test_raises_when_year_has_no_readable_manual(odd_tables, output):
    with pytest.raises(SourceError, match="No manual of 2005"):
        jobs.run_review_agent(odd_tables, output, guideline_year=2005)
    with pytest.raises(SourceError, match="No manual of manuals/none/2019"):
        jobs.run_coding_agent(
            odd_tables, output, browse=True, edition="manuals/none/2019"
        )
