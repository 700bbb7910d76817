"""Update the labelled dataset with model-generated cases and reviewer approvals; neither overwrites the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_json

from casewright.functions.json_values import text_at
from casewright.functions.text import label, or_empty, trim_whitespace
from casewright.operators.frames import union_by_name
from casewright.operators.merge import update_rows
from casewright.plans.lineage import checkpoint_frame
from casewright.review.store import KEY_COLUMNS, with_key_columns


def _build_case_rows(screened_artifacts: DataFrame, run_at: str) -> DataFrame:
    return screened_artifacts.filter("verdict = 'eligible'").select(
        "docket_id",
        "review_version",
        "guideline_year",
        "source_run_id",
        lit(run_at).alias("generated_at_utc"),
        lit(run_at).alias("updated_at_utc"),
        *(
            or_empty(text_at("artifact", f"$.{name}")).alias(name)
            for name in ("docket_support_status", "queue_label")
        ),
        to_json("facts").alias("input_case_facts_json"),
        col("facts_text").alias("input_case_facts_text"),
        col("fact_count").alias("input_case_fact_count"),
        col("offense_level").alias("ground_truth_offense_level"),
    )


def merge_cases(
    dataset: DataFrame, screened_artifacts: DataFrame, run_at: str
) -> DataFrame:
    """Upsert eligible artifacts into the dataset and add each row's ``action``: inserted, updated or kept.

    Updated rows keep their approval and their original generation timestamp.
    """
    existing = with_key_columns(dataset)
    cases = checkpoint_frame(
        with_key_columns(_build_case_rows(screened_artifacts, run_at))
    )
    updated = update_rows(
        existing, cases, KEY_COLUMNS, only_if_null=["generated_at_utc"]
    )
    inserted = cases.join(
        existing.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti"
    )
    action = expr(
        "case when matched then 'updated' when not matched then 'kept' else 'inserted' end as action"
    )
    return union_by_name([updated, inserted]).select(*dataset.columns, action)


def apply_verdicts(dataset: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Set the approval columns on dataset rows that have a verdict, and flag those rows as ``matched``.

    ``verdicts`` has one row per docket and version, with ``review_decision``, ``reviewer_name`` and ``decided_at``.
    """
    decision = or_empty(trim_whitespace("review_decision"))
    updates = with_key_columns(verdicts).select(
        *KEY_COLUMNS,
        (label(decision) == "approved").alias("approved"),
        decision.alias("review_decision"),
        trim_whitespace("reviewer_name").alias("approved_by"),
        col("decided_at").alias("reviewed_at_utc"),
        col("decided_at").alias("updated_at_utc"),
    )
    return update_rows(with_key_columns(dataset), updates, KEY_COLUMNS).drop("version")
