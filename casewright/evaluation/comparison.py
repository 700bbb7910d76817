"""Compare baselines and rank the prompt variants within a sweep."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    row_number,
    struct,
)

from casewright.evaluation import coding, sentencing
from casewright.evaluation.sentencing_cases import get_labelled_cases, load_strict_cases
from casewright.operators.frames import column_or_null, union_by_name
from casewright.operators.keyed import lookup_join, top_n_per_key
from casewright.sources.tables import Tables
from casewright.traces.replies import SENTENCING_TOOLS_EXPERIMENT

EXPERIMENTS = {
    "coding": ("coding_rag", "coding_agentic", "coding_tools"),
    "sentencing": (*sentencing.RETRIEVAL_EXPERIMENTS, SENTENCING_TOOLS_EXPERIMENT),
}
SCREENING_CASES = 3
FINALISTS = 2


def score_sentencing_traces(traces: DataFrame, tables: Tables) -> DataFrame:
    """Score the traces of all three sentencing baselines against their respective evaluation cases."""
    retrieval_scores = sentencing.score_retrieval_traces(
        traces, load_strict_cases(tables)
    )
    return union_by_name(
        [
            retrieval_scores,
            sentencing.score_tool_traces(
                traces, get_labelled_cases(tables["review_dataset"])
            ),
        ]
    )


def compute_baseline_results(
    tables: Tables, domains: Sequence[str] = tuple(EXPERIMENTS)
) -> DataFrame:
    """Aggregate summary metrics per experiment across all runs, excluding sweeps. Errors count as incorrect."""
    traces = tables["agent_traces"].filter("prompt_variant is null")
    scored_dfs = []
    if "coding" in domains:
        scored_dfs.append(
            coding.scored_predictions(
                traces, coding.expected_codes(tables["diagnoses"])
            )
        )
    if "sentencing" in domains:
        scored_dfs.append(score_sentencing_traces(traces, tables))
    scored_df = union_by_name(scored_dfs)

    def average(metric: str) -> Column:
        return avg(column_or_null(scored_df, metric, "double"))

    return scored_df.groupBy("experiment").agg(
        count_distinct("run_id").alias("run_count"),
        count("*").alias("row_count"),
        expr("count_if(status = 'error') as error_count"),
        average("exact_match").alias("exact_match_rate"),
        average("precision").alias("mean_precision"),
        average("recall").alias("mean_recall"),
        average("primary_correct").alias("primary_accuracy"),
    )


def _variant_metrics(condition: str) -> Column:
    """Aggregate rows matching ``condition`` into a case count and mean metrics. Means use successful cases only."""
    success_condition = f"{condition} and status = 'ok'"
    return struct(
        expr(f"count_if({condition})").alias("case_count"),
        *(
            coding.mean(metric, success_condition).alias(f"mean_{metric}")
            for metric in ("f1", "recall", "seconds")
        ),
    )


def _rank_by_metrics(metrics_col: str) -> Column:
    f1, recall, seconds = (
        F.round(f"{metrics_col}.mean_{metric}", 9)
        for metric in ("f1", "recall", "seconds")
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        f1.desc(), recall.desc(), seconds, "prompt_variant"
    )
    return row_number().over(rank_window)


def variant_ranking(
    scored_df: DataFrame,
    screening_cases: int = SCREENING_CASES,
    finalists: int = FINALISTS,
) -> DataFrame:
    """Rank each sweep's prompt variants on its first few cases, then rerank with the finalists scored on all cases.

    ``screening`` holds the first-stage metrics and ``final`` holds the second-stage metrics.
    """
    sweep_scores = scored_df.dropna(subset=["run_id", "prompt_variant"]).withColumn(
        "seconds", expr("coalesce(execution_duration_ms, 0) / 1000")
    )
    screening_keys = top_n_per_key(
        sweep_scores.select("run_id", "hadm_id").distinct(),
        ["run_id"],
        ["hadm_id"],
        screening_cases,
    )
    return (
        lookup_join(sweep_scores, screening_keys, ["hadm_id", "run_id"])
        .groupBy("run_id", "prompt_variant")
        .agg(
            _variant_metrics("rank is not null").alias("screening"),
            _variant_metrics("true").alias("complete"),
        )
        .withColumn("stage1_rank", _rank_by_metrics("screening"))
        .withColumn("finalist", col("stage1_rank") <= finalists)
        .withColumn("final", expr("if(finalist, complete, screening)"))
        .withColumn("final_rank", _rank_by_metrics("final"))
        .drop("complete")
    )
