"""Queries that compute evaluation cases and scores from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.evaluation import case_sources, comparison, sentencing, sentencing_cases
from casewright.manuals.code_tree import code_nodes
from casewright.manuals.editions import filter_by_years
from casewright.sources.tables import Tables


def case_source_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict cases with their charges and acceptance flags."""
    return case_sources.case_source(Tables(spark, data_dir)["docket_lookups"])


def case_year_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the sentencing year and acceptance flag for each docket in the review dataset."""
    tables = Tables(spark, data_dir)
    dockets = (
        case_sources.filter_valid_docket_ids(tables["review_dataset"])
        .select("docket_id")
        .distinct()
    )
    return case_sources.with_resolved_year(dockets, tables["docket_lookups"])


def sentencing_case_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict and released cases in a common schema, with each set numbered in evaluation order."""
    return sentencing_cases.with_evaluation_position(
        sentencing_cases.load_all_cases(Tables(spark, data_dir))
    )


def review_eval_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current review dataset as evaluation cases."""
    return sentencing_cases.load_review_cases(Tables(spark, data_dir)).drop("edition")


def sentencing_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the two retrieval baselines on the strict cases. ``jobs.evaluate_sentencing`` writes these scores."""
    tables = Tables(spark, data_dir)
    return sentencing.score_retrieval_traces(
        tables["agent_traces"], sentencing_cases.load_strict_cases(tables)
    ).select(
        "trace_id",
        "experiment",
        "run_id",
        "docket_id",
        "case_year",
        "status",
        "expected_level",
        "predicted_level",
        "non_empty",
        "evaluated",
        "exact_match",
    )


def review_dataset_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the tool-using baseline on the review dataset. ``jobs.evaluate_review_dataset`` writes these scores."""
    tables = Tables(spark, data_dir)
    return sentencing.score_tool_traces(
        tables["agent_traces"], sentencing_cases.load_review_cases(tables)
    ).select(
        *(
            "trace_id",
            "run_id",
            "docket_id",
            "case_year",
            "year_status",
            case_sources.FLAG,
            "supported_year",
        ),
        "status",
        "expected_level",
        "predicted_level",
        "exact_match",
    )


def sentencing_evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scores per run for the three sentencing baselines."""
    tables = Tables(spark, data_dir)
    return sentencing.run_summaries(
        comparison.score_sentencing_traces(tables["agent_traces"], tables)
    )


def baseline_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a comparison table of the six baselines. ``jobs.compare_baselines`` writes a summary of each."""
    return comparison.compute_baseline_results(Tables(spark, data_dir))
