"""Validate stored artifacts, extract their calculation steps, and compact them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    size,
    transform,
    try_variant_get,
    when,
)

from casewright.functions.json_compaction import compacted
from casewright.functions.json_values import (
    is_true_at,
    parse_json_object,
    list_at,
    text_at,
    type_at,
    lenient_integer_at,
)
from casewright.functions.text import or_empty
from casewright.operators.frames import with_columns_evaluated_once
from casewright.operators.keyed import first_per_key
from casewright.review.store import version

# Allowed values for each artifact label.
ALLOWED_LABELS = {
    "docket_support_status": ("supported", "unsupported"),
    "queue_label": (
        "ready_for_review",
        "needs_manual_followup",
        "insufficient_evidence",
    ),
    "document_role": (
        "government_sentencing_memo",
        "defense_sentencing_memo",
        "plea_agreement",
        "stipulation",
        "presentence_report",
        "other",
        "unknown",
    ),
    "support_strength": ("strong", "medium", "weak"),
}

DOCUMENTS = "$.selected_documents"
FACTS = "$.case_facts"
STEPS = "$.offense_level_steps"
OFFENSE_LEVEL_PATH = "$.final_total_offense_level"
_KEY_COLUMNS = ("docket_id", "review_version")


def get_latest_artifacts(artifacts: DataFrame) -> DataFrame:
    """Return the latest row per docket and version, with its parsed ``artifact`` (null if parsing fails)."""
    order_by = [desc("updated_at_utc"), desc("artifact_json"), desc("source_run_id")]
    latest_artifacts = first_per_key(
        artifacts.withColumn("review_version", version()), _KEY_COLUMNS, order_by
    )
    return with_columns_evaluated_once(
        latest_artifacts, artifact=parse_json_object("artifact_json")
    )


def is_included(step: Column | str) -> Column:
    """Return whether a calculation step counts towards the total offense level."""
    return is_true_at(step, "$.included_in_total_offense_level")


def violations(latest_artifacts: DataFrame) -> DataFrame:
    """Return one row per artifact and violated ``rule``, with the number of invalid values."""
    evidence = flatten(
        transform(
            list_at("artifact", STEPS),
            lambda step: list_at(step, "$.sentencing_evidence"),
        )
    )
    items_by_label = {
        "docket_support_status": array("artifact"),
        "queue_label": array("artifact"),
        "document_role": list_at("artifact", DOCUMENTS),
        "support_strength": concat(
            list_at("artifact", FACTS), list_at("artifact", STEPS), evidence
        ),
    }

    def count_invalid_values(name: str) -> Column:
        return size(
            F.filter(
                items_by_label[name],
                lambda item: ~or_empty(text_at(item, f"$.{name}")).isin(
                    *ALLOWED_LABELS[name]
                ),
            )
        )

    counts = {name: count_invalid_values(name) for name in items_by_label}
    counts["final_total_offense_level"] = (
        ~type_at("artifact", OFFENSE_LEVEL_PATH).isin("BIGINT", "VOID")
    ).cast("int")
    counts_by_rule = map_from_arrays(lit(list(counts)), array(*counts.values()))
    violation_counts = when(col("artifact").isNull(), expr("map('json', 1)")).otherwise(
        counts_by_rule
    )
    return latest_artifacts.select(
        *_KEY_COLUMNS, explode(violation_counts).alias("rule", "violations")
    ).filter("violations > 0")


def extract_calculation_steps(latest_artifacts: DataFrame) -> DataFrame:
    """Return each artifact's steps with the running level and whether they sum to the stated total (``adds_up``)."""
    stated_total = lenient_integer_at("artifact", OFFENSE_LEVEL_PATH).alias("stated")
    steps = latest_artifacts.select(
        *_KEY_COLUMNS,
        stated_total,
        posexplode(list_at("artifact", STEPS)).alias("index", "step"),
    ).select(
        *_KEY_COLUMNS,
        "stated",
        (col("index") + 1).alias("step_number"),
        text_at("step", "$.step_name").alias("step_name"),
        text_at("step", "$.guideline_reference").alias("guideline_reference"),
        try_variant_get("step", "$.proposed_adjustment", "int").alias(
            "proposed_adjustment"
        ),
        is_included("step").alias("included"),
        size(list_at("step", "$.sentencing_evidence")).alias("evidence_count"),
    )
    artifact_window = Window.partitionBy(*_KEY_COLUMNS)
    adjustment_sum = expr("sum(if(included, coalesce(proposed_adjustment, 0), 0))")
    return steps.withColumns(
        {
            "running_level": adjustment_sum.over(
                artifact_window.orderBy("step_number")
            ),
            "adds_up": adjustment_sum.over(artifact_window) == col("stated"),
        }
    ).drop("stated")


def compact_artifacts(latest_artifacts: DataFrame) -> DataFrame:
    """Return each artifact in the compact form used as model input, or nulls if it cannot be parsed."""
    return latest_artifacts.select(
        *_KEY_COLUMNS, inline(array(compacted(col("artifact_json"))))
    )
