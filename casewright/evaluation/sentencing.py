"""Score predicted offense levels. Levels are compared as strings, so "12" does not match "12.0"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from casewright.evaluation.sentencing_cases import evaluation_order
from casewright.functions.text import trim_whitespace
from casewright.operators.keyed import first_per_key, lookup_join
from casewright.sources.logs import deduplicate_traces
from casewright.traces.replies import (
    SENTENCING_TOOLS_EXPERIMENT,
    predicted_level,
    prediction_status,
    with_parsed_answer,
)

RETRIEVAL_EXPERIMENTS = ("sentencing_rag", "sentencing_agentic")


def extract_level_predictions(traces: DataFrame, *experiments: str) -> DataFrame:
    """Return the experiments' deduplicated traces with their ``status`` (ok or error) and ``predicted_level``."""
    predictions = with_parsed_answer(
        traces.filter(col("experiment").isin(*experiments))
    ).select(
        "trace_id",
        "experiment",
        "run_id",
        "prompt_variant",
        trim_whitespace("docket_id").alias("docket_id"),
        prediction_status().alias("status"),
        predicted_level().alias("predicted_level"),
    )
    return deduplicate_traces(predictions)


def with_level_scores(cases: DataFrame) -> DataFrame:
    """Compare ``predicted_level`` with ``expected_level``. The flags are never null, so errors count as incorrect."""
    return cases.selectExpr(
        "*",
        "predicted_level is not null as non_empty",
        "expected_level != '' as evaluated",
        "(predicted_level = expected_level) is true as exact_match",
    )


def score_retrieval_traces(traces: DataFrame, cases: DataFrame) -> DataFrame:
    """Score retrieval baseline traces against the first case per docket in the output of ``normalise_cases``."""
    deduplicated_cases = first_per_key(
        cases.drop("case_summary"),
        ["docket_id"],
        [*evaluation_order(), "expected_level"],
    )
    return with_level_scores(
        lookup_join(
            extract_level_predictions(traces, *RETRIEVAL_EXPERIMENTS),
            deduplicated_cases,
            ["docket_id"],
            "inner",
        )
    )


def score_tool_traces(traces: DataFrame, cases: DataFrame) -> DataFrame:
    """Score the tool-using baseline's traces against the review dataset cases, joined on ``docket_id``."""
    labels = cases.drop("input_case_facts_text")
    return with_level_scores(
        lookup_join(
            extract_level_predictions(traces, SENTENCING_TOOLS_EXPERIMENT),
            labels,
            ["docket_id"],
            "inner",
        )
    )


def run_summaries(scored_df: DataFrame) -> DataFrame:
    """Compute each run's exact match rate (errors count as incorrect) and mean absolute error over numeric levels."""
    absolute_error = "abs(try_cast(predicted_level as decimal(18, 2)) - try_cast(expected_level as decimal(18, 2)))"
    return scored_df.groupBy("experiment", "run_id").agg(
        count("*").alias("row_count"),
        expr("count_if(status = 'error') as error_count"),
        expr("avg(int(non_empty)) as non_empty_rate"),
        expr("avg(int(exact_match)) as exact_match_rate"),
        expr(f"avg(double({absolute_error})) as mean_level_error"),
    )
