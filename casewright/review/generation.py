"""Build artifacts from the answers of two model stages: the first analyses a docket, the second extracts its facts.

Stage answers are read from traces, whether ``baselines.review`` has just produced them or they were recorded elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
    try_parse_json,
    when,
)

from casewright.dockets.files import filter_docket_exports
from casewright.functions.json_values import (
    list_at,
    text_at,
    lenient_integer_at,
    set_json_fields,
)
from casewright.functions.text import or_empty
from casewright.operators.frames import with_columns_evaluated_once
from casewright.operators.numbering import apply_ordered_limit
from casewright.review.artifacts import (
    DOCUMENTS,
    FACTS,
    OFFENSE_LEVEL_PATH,
    STEPS,
    get_latest_artifacts,
)
from casewright.review.screening import screen_artifacts
from casewright.review.store import ARTIFACTS, CURRENT_VERSION, version
from casewright.sources.layouts import TABLE_SCHEMAS
from casewright.traces.replies import with_parsed_answer
from casewright.traces.runs import MAX_ATTEMPTS, REVIEW_STAGES, filter_review_traces

GUIDELINE_YEAR = 2024
OUTCOMES = ("skipped_existing", "stage1_failed", "stage2_failed", "generated")
REFRESH_OUTCOMES = ("unreadable", "stage2_failed", "refreshed")


def get_latest_stage_answers(
    traces: DataFrame, stages: Sequence[str] = REVIEW_STAGES
) -> DataFrame:
    """Return each docket's latest valid answer as one struct per stage: ``request_time``, ``trace_id`` and ``json``.

    ``max`` is unaffected by duplicates and arrival order, so this also works on a streaming DataFrame.
    """
    attempts = filter_review_traces(traces).filter(
        col("experiment").isin(*stages) & (col("attempt") <= MAX_ATTEMPTS)
    )
    answer = struct("request_time", "trace_id", col("braced").alias("json"))
    return (
        with_parsed_answer(attempts)
        .filter("answer is not null")
        .groupBy("docket_id")
        .agg(
            *(
                F.max(when(col("experiment") == stage, answer)).alias(stage)
                for stage in stages
            )
        )
    )


def stage_outcome() -> Column:
    """Return the outcome of a ``get_latest_stage_answers`` row: the first stage that failed, or "generated"."""
    return (
        when(col("review_stage1").isNull(), "stage1_failed")
        .when(col("review_stage2").isNull(), "stage2_failed")
        .otherwise("generated")
    )


def _with_second_stage_facts(analysis: Column) -> Column:
    """Return ``analysis`` as JSON text with the second-stage answer's case facts, or null if either is missing."""
    facts = list_at(try_parse_json("review_stage2.json"), FACTS)
    return when(
        col("review_stage2").isNotNull(), set_json_fields(analysis, case_facts=facts)
    )


def with_assembled_artifact(answers: DataFrame) -> DataFrame:
    """Add ``artifact_json`` and the parsed ``artifact`` to the output of ``get_latest_stage_answers``.

    The columns are null unless both stages have an answer.
    """
    assembled = answers.withColumn(
        "artifact_json", _with_second_stage_facts(try_parse_json("review_stage1.json"))
    )
    return with_columns_evaluated_once(
        assembled, artifact=try_parse_json("artifact_json")
    )


def artifact_fields() -> dict[str, Column]:
    """Return the artifacts table columns derived from the parsed ``artifact``; all are null if it is null."""
    fields = {
        "docket_support_status": or_empty(
            text_at("artifact", "$.docket_support_status")
        ),
        "queue_label": or_empty(text_at("artifact", "$.queue_label")),
        "final_total_offense_level": lenient_integer_at("artifact", OFFENSE_LEVEL_PATH),
        "selected_document_count": size(list_at("artifact", DOCUMENTS)),
        "offense_level_step_count": size(list_at("artifact", STEPS)),
        "case_facts_count": size(list_at("artifact", FACTS)),
    }
    return {
        name: when(col("artifact").isNotNull(), value) for name, value in fields.items()
    }


def build_artifact_rows(artifacts: DataFrame, run_at: str) -> DataFrame:
    """Convert new or changed artifacts to the artifacts table schema."""
    timestamps = {"generated_at_utc": lit(run_at), "updated_at_utc": lit(run_at)}
    return artifacts.withColumns(artifact_fields() | timestamps).select(
        *TABLE_SCHEMAS[ARTIFACTS].schema.names
    )


def generate_review_artifacts(
    files: DataFrame,
    traces: DataFrame,
    artifacts: DataFrame,
    *,
    review_version: int = CURRENT_VERSION,
    guideline_year: int = GUIDELINE_YEAR,
    dockets: Sequence[str] = (),
    limit: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return one row per docket that has documents, with its ``outcome`` and, if generated, its screened artifact."""
    candidate_dockets = apply_ordered_limit(
        filter_docket_exports(files, dockets).select("docket_id").distinct(),
        ["docket_id"],
        limit,
    )
    existing_dockets = (
        artifacts.filter((version() == review_version) & lit(not overwrite))
        .select("docket_id")
        .distinct()
    )
    is_skipped = col("skipped").isNotNull()
    answers = (
        candidate_dockets.join(
            existing_dockets.withColumn("skipped", lit(True)), "docket_id", "left"
        )
        .join(get_latest_stage_answers(traces), "docket_id", "left")
        .withColumn(
            "outcome", when(is_skipped, "skipped_existing").otherwise(stage_outcome())
        )
        .withColumn("review_stage2", when(~is_skipped, col("review_stage2")))
    )
    return screen_artifacts(with_assembled_artifact(answers)).withColumns(
        {
            "review_version": lit(review_version),
            "guideline_year": lit(guideline_year),
            "in_dataset": expr("if(outcome = 'generated', verdict = 'eligible', null)"),
        }
    )


def refresh_facts(
    artifacts: DataFrame, traces: DataFrame, review_version: int = CURRENT_VERSION
) -> DataFrame:
    """Update a version's artifacts with the case facts from the latest second-stage answer, then rescreen them."""
    existing = get_latest_artifacts(
        artifacts.filter(version() == review_version)
    ).withColumnRenamed("artifact", "before")
    outcome = (
        when(col("before").isNull(), "unreadable")
        .when(col("review_stage2").isNull(), "stage2_failed")
        .otherwise("refreshed")
    )
    refreshed = existing.join(
        get_latest_stage_answers(traces, ["review_stage2"]), "docket_id", "left"
    ).withColumns(
        {
            "outcome": outcome,
            "artifact_json": coalesce(
                _with_second_stage_facts(col("before")), "artifact_json"
            ),
        }
    )
    artifact = expr("if(outcome = 'refreshed', try_parse_json(artifact_json), before)")

    def count_facts(artifact_col: str) -> Column:
        return when(col(artifact_col).isNotNull(), size(list_at(artifact_col, FACTS)))

    return screen_artifacts(
        with_columns_evaluated_once(refreshed, artifact=artifact)
    ).withColumns(
        {"facts_before": count_facts("before"), "facts_after": count_facts("artifact")}
    )
