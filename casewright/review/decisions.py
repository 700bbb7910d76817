"""Replay completed review decisions and copy approvals between versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, lit, parse_json, struct, to_json

from casewright.functions.json_values import parse_json_object, set_json_fields
from casewright.functions.text import (
    empty_as_null,
    has_text,
    label,
    or_empty,
    trim_to_null,
)
from casewright.operators.keyed import first_per_key
from casewright.review.store import validate_version, version

ANONYMOUS_REVIEWER = "anonymous_reviewer"
COPY_TOKEN = "copied_approval"


def is_completed() -> Column:
    """Return whether a decision row is a completed review."""
    return label("claim_status") == "completed"


def is_approval() -> Column:
    """Return whether a decision row approves its docket."""
    return (
        has_text("docket_id")
        & is_completed()
        & (label("review_decision") == "approved")
    )


def _reviewer() -> Column:
    return coalesce(empty_as_null("reviewer_name"), lit(ANONYMOUS_REVIEWER))


def get_completed_verdicts(
    decisions: DataFrame, review_version: int, run_at: str
) -> DataFrame:
    """Return a version's completed reviews that have a decision, in the format ``dataset.apply_verdicts`` expects."""
    has_verdict = is_completed() & has_text("review_decision") & has_text("docket_id")
    version_decisions = decisions.filter(
        (version() == validate_version(review_version)) & has_verdict
    )
    deduplicated = first_per_key(
        version_decisions, ["docket_id"], [desc("review_version")]
    )
    return deduplicated.withColumns(
        {"reviewer_name": _reviewer(), "decided_at": lit(run_at)}
    )


def build_approval_copies(
    decisions: DataFrame, dataset: DataFrame, from_version: int, to_version: int
) -> DataFrame:
    """Copy ``from_version`` approvals as ``to_version`` decision rows, for dockets in the target version's dataset.

    Each copy's ``verification_json`` records its source version; text that is not a JSON object is preserved in it
    as ``copied_from_raw``.
    """
    if validate_version(from_version) == validate_version(to_version):
        raise ValueError("Approvals can only be copied between different versions.")
    wrapped_raw = parse_json(
        to_json(struct(trim_to_null("verification_json").alias("copied_from_raw")))
    )
    verification = set_json_fields(
        coalesce(parse_json_object("verification_json"), wrapped_raw),
        copied_from_review_version=lit(from_version),
        review_version=lit(to_version),
    )
    approvals = decisions.filter((version() == from_version) & is_approval())
    target_dockets = (
        dataset.filter(version() == to_version).select("docket_id").distinct()
    )
    return (
        first_per_key(approvals, ["docket_id"], [desc("review_version")])
        .join(target_dockets, "docket_id", "left_semi")
        .withColumns(
            {
                "review_version": lit(to_version),
                "reviewer_name": _reviewer(),
                "claim_status": lit("completed"),
                "claim_token": lit(COPY_TOKEN),
                "review_decision": lit("approved"),
                "verification_json": verification,
                **{
                    name: or_empty(name)
                    for name in ("claimed_at_utc", "updated_at_utc", "review_notes")
                },
            }
        )
    )
