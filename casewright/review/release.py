"""Build and audit the published dataset, which has one input and label per approved docket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from casewright.functions.text import has_text
from casewright.operators.keyed import first_per_key
from casewright.review.decisions import is_approval

# Sort columns for deduplicating a docket's dataset rows, in priority order; sorted descending with nulls last.
_DEDUP_ORDER_COLUMNS = (
    "review_version",
    "reviewed_at_utc",
    "updated_at_utc",
    "generated_at_utc",
    "source_run_id",
    "input_case_facts_text",
    "ground_truth_offense_level",
)


def is_usable() -> Column:
    """Check whether a dataset row has both facts and a label."""
    return (
        has_text("input_case_facts_text")
        & col("ground_truth_offense_level").isNotNull()
    )


def get_latest_per_docket(dataset: DataFrame) -> DataFrame:
    """Return the latest dataset row for each docket."""
    return first_per_key(
        dataset, ["docket_id"], [desc(name) for name in _DEDUP_ORDER_COLUMNS]
    )


def get_approved_dockets(decisions: DataFrame) -> DataFrame:
    """Return the distinct IDs of dockets approved in any version."""
    return decisions.filter(is_approval()).select("docket_id").distinct()


def approved_release(decisions: DataFrame, dataset: DataFrame) -> DataFrame:
    """Return ``input`` and ``output`` from the latest usable row of each approved docket."""
    return (
        get_latest_per_docket(dataset.filter(is_usable()))
        .join(get_approved_dockets(decisions), "docket_id", "left_semi")
        .selectExpr(
            "docket_id",
            "input_case_facts_text as input",
            "ground_truth_offense_level as output",
        )
    )


def build_release_audit(decisions: DataFrame, dataset: DataFrame) -> DataFrame:
    """Return the total, usable and duplicate row counts and the release status for each approved docket."""
    counts = dataset.groupBy("docket_id").agg(
        count("*").alias("dataset_rows"), count_if(is_usable()).alias("usable_rows")
    )
    return (
        get_approved_dockets(decisions)
        .join(counts, "docket_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "greatest(usable_rows - 1, 0) as duplicate_rows",
            "if(usable_rows > 0, 'released', 'missing_usable_row') as status",
        )
    )
