"""Live views of the trace log.

These are streaming aggregations in update mode. State holds one entry per trace ID and one per group. A watermark
bounds the state only if ``Pace.max_lateness`` is set; otherwise traces are included no matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, window

from casewright.evaluation.coding import (
    code_predictions,
    expected_codes,
    scored_against,
)
from casewright.operators.keyed import broadcast_if_small
from casewright.review.generation import (
    artifact_fields,
    get_latest_stage_answers,
    with_assembled_artifact,
)
from casewright.sources.tables import Tables
from casewright.streaming.runner import Pace, once_each, table_stream, upserted_table

WINDOW_MINUTES, SLIDE_MINUTES = 60, 15


def live_artifacts(tables: Tables, pace: Pace = Pace()) -> DataFrame:
    """Maintain the ``live_artifacts`` table: one artifact per docket, built from the latest answers of both stages."""
    answers = get_latest_stage_answers(
        table_stream(tables, "agent_traces", pace)
    ).dropna()
    artifacts = with_assembled_artifact(answers).select(
        "docket_id",
        col("review_stage1.trace_id").alias("stage1_trace_id"),
        col("review_stage2.trace_id").alias("stage2_trace_id"),
        greatest("review_stage1.request_time", "review_stage2.request_time").alias(
            "updated_at"
        ),
        *(column.alias(name) for name, column in artifact_fields().items()),
        "artifact_json",
    )
    return upserted_table(
        artifacts, tables.stored("live_artifacts").path, ["docket_id"], pace
    )


def run_throughput(tables: Tables, pace: Pace = Pace()) -> DataFrame:
    """Maintain the ``run_throughput`` table: trace counts, failures and mean duration per experiment and window."""
    traces = table_stream(tables, "agent_traces", pace).select(
        "trace_id", "experiment", "request_time", "state", "execution_duration_ms"
    )
    window_metrics = (
        once_each(traces, "trace_id", "request_time", pace)
        .groupBy(
            window(
                "request_time", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
            ),
            "experiment",
        )
        .agg(
            count("*").alias("trace_count"),
            expr("count_if(state = 'OK') as ok_count"),
            expr("avg(execution_duration_ms) / 1000 as mean_seconds"),
        )
        .selectExpr(
            "window.start as window_start",
            "experiment",
            "trace_count",
            "ok_count",
            "trace_count - ok_count as failed_count",
            f"trace_count / {WINDOW_MINUTES} as traces_per_minute",
            "mean_seconds",
        )
    )
    return upserted_table(
        window_metrics,
        tables.stored("run_throughput").path,
        ["window_start", "experiment"],
        pace,
    )


def live_scores(tables: Tables, pace: Pace = Pace()) -> DataFrame:
    """Maintain the ``live_scores`` table: running mean scores per coding run, against diagnoses as of stream start."""
    traces = table_stream(tables, "agent_traces", pace).dropna(subset="run_id")
    predictions = once_each(code_predictions(traces), "trace_id", "request_time", pace)
    run_scores = (
        scored_against(
            predictions, broadcast_if_small(expected_codes(tables["diagnoses"]))
        )
        .groupBy("run_id", "experiment")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(status = 'error') as error_count"),
            avg("precision").alias("mean_precision"),
            avg("recall").alias("mean_recall"),
            expr("avg(int(primary_correct)) as primary_accuracy"),
            F.max("request_time").alias("last_request_time"),
        )
    )
    return upserted_table(
        run_scores, tables.stored("live_scores").path, ["run_id", "experiment"], pace
    )
