"""Process the decisions submitted by reviewers, including their notes and verification payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, md5, when

from casewright.functions.json_values import parse_json_object
from casewright.functions.text import has_text, or_empty, trim_whitespace
from casewright.review.leases import last_calls
from casewright.review.store import (
    with_key_columns,
    deduplicate_decisions,
    upsert_rows,
    version,
)


def has_docket_and_reviewer() -> Column:
    """Check whether a submission has a non-blank docket ID and reviewer name."""
    return has_text("docket_id") & has_text("reviewer_name")


def build_submitted_decisions(submissions: DataFrame) -> DataFrame:
    """Build a completed decision from the latest submission per docket and version, regardless of claim ownership.

    The new claim token is derived deterministically from the submission, so applying a submission is idempotent.
    """
    trimmed_columns = {
        name: trim_whitespace(name) for name in ("docket_id", "reviewer_name")
    }
    valid_submissions = submissions.filter(has_docket_and_reviewer()).withColumns(
        trimmed_columns
    )
    payload = when(
        parse_json_object("verification_json").isNotNull(), col("verification_json")
    ).otherwise("{}")
    return last_calls(
        with_key_columns(valid_submissions).drop("review_version")
    ).select(
        "docket_id",
        "review_version",
        "reviewer_name",
        lit("completed").alias("claim_status"),
        md5(
            concat_ws(":", "docket_id", "review_version", "call_id", "decided_at")
        ).alias("claim_token"),
        *(
            col("decided_at").alias(name)
            for name in ("decided_at", "claimed_at_utc", "updated_at_utc")
        ),
        *(or_empty(name).alias(name) for name in ("review_decision", "review_notes")),
        payload.alias("verification_json"),
    )


def merge_submitted_decisions(decisions: DataFrame, submitted: DataFrame) -> DataFrame:
    """Upsert rows from ``build_submitted_decisions`` into the deduplicated decisions, flagged as ``submitted``."""
    existing = deduplicate_decisions(decisions).withColumns(
        {"review_version": version(), "submitted": lit(False)}
    )
    return upsert_rows(
        existing.drop("version"), submitted.withColumn("submitted", lit(True))
    )
