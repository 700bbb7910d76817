"""Retry outcomes and progress metrics for the runs that generate review artifacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)

from casewright.functions.text import has_text, trim_whitespace
from casewright.functions.times import clock_text
from casewright.sources.logs import deduplicate_traces
from casewright.traces.replies import with_parsed_answer

REVIEW_STAGES = ("review_stage1", "review_stage2")
MAX_ATTEMPTS = 3
EXPECTED_DOCKETS = 1_500


def filter_review_traces(traces: DataFrame) -> DataFrame:
    """Filter to review-stage traces with a non-blank docket ID, and trim the ID. Does not deduplicate."""
    review_traces = traces.filter(
        col("experiment").isin(*REVIEW_STAGES) & has_text("docket_id")
    )
    return review_traces.withColumn("docket_id", trim_whitespace("docket_id"))


def compute_retry_outcomes(
    traces: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Compute the final outcome per run, stage and docket, counting a retry only if the previous attempt failed."""
    attempt_numbers = range(1, max_attempts + 1)
    attempts = with_parsed_answer(
        filter_review_traces(traces).filter(
            f"run_id is not null and attempt between 1 and {max_attempts}"
        )
    )
    error = when(col("reply_status") != "parsed", coalesce("error", lit("unparsed")))
    outcome = struct("trace_id", "attempt", error.alias("error"))
    pivoted_attempts = attempts.groupBy("run_id", "experiment", "docket_id").agg(
        *(
            F.min(when(col("attempt") == number, outcome)).alias(f"attempt_{number}")
            for number in attempt_numbers
        )
    )
    # Work backwards from the last attempt: a failed attempt takes the outcome of its retry, if there was one.
    final_outcome = lit(None)
    for attempt in (col(f"attempt_{number}") for number in reversed(attempt_numbers)):
        final_outcome = coalesce(
            when(attempt["error"].isNotNull(), final_outcome), attempt
        )
    return (
        pivoted_attempts.withColumn("final", final_outcome)
        .dropna(subset="final")
        .selectExpr(
            "run_id",
            "experiment",
            "docket_id",
            "final.attempt as attempts_used",
            "if(final.error is null, 'ok', 'error') as status",
            "final.trace_id",
            "final.error",
        )
    )


def compute_run_progress(
    traces: DataFrame, expected_dockets: int = EXPECTED_DOCKETS
) -> DataFrame:
    """Compute each run's docket count, attempt counts and throughput so far, and its ETA at that throughput."""
    start_micros = unix_micros("request_time")
    end_micros = start_micros + greatest("execution_duration_ms", lit(0)) * 1_000
    run_metrics = (
        deduplicate_traces(filter_review_traces(traces).dropna(subset="run_id"))
        .groupBy("run_id")
        .agg(
            count_distinct("docket_id").alias("processed"),
            count("*").alias("attempts"),
            count_if(col("state") != "OK").alias("failed_attempts"),
            floor((F.max(end_micros) - F.min(start_micros)) / 1_000).alias(
                "elapsed_ms"
            ),
        )
    )
    remaining_seconds = expr(
        f"elapsed_ms * greatest({expected_dockets} - processed, 0) div (processed * 1000)"
    )
    return run_metrics.select(
        "*",
        expr("if(elapsed_ms > 0, processed / (elapsed_ms / 60000), 0)").alias(
            "dockets_per_minute"
        ),
        clock_text(remaining_seconds).alias("eta"),
    )
