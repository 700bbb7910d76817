"""Build the review queue and assign its dockets to reviewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from casewright.functions.text import has_text, label, or_empty, trim_whitespace
from casewright.functions.times import iso_timestamp
from casewright.operators.frames import union_by_name
from casewright.operators.keyed import first_per_key, salted_lookup_join
from casewright.operators.numbering import with_row_number
from casewright.review.decisions import is_completed
from casewright.review.leases import LEASE_MINUTES
from casewright.review.store import CURRENT_VERSION, DRAFT_COLUMNS, version

REVIEW_COLUMNS = (
    "reviewer_name",
    "claim_status",
    "claim_token",
    "claimed_at_utc",
    "review_decision",
)


def review_queue(
    artifacts: DataFrame, decisions: DataFrame, review_version: int = CURRENT_VERSION
) -> DataFrame:
    """Return a version's supported artifacts that have an offense level, joined with their review state.

    A docket with no review in this version falls back to the completed review from the highest other version and
    is flagged as ``carried_forward``.
    """
    is_current = version() == review_version
    reviews = first_per_key(
        decisions.filter(is_current | is_completed()),
        ["docket_id"],
        [is_current.desc(), desc("review_version")],
    ).select(
        "docket_id",
        *dict.fromkeys(REVIEW_COLUMNS + DRAFT_COLUMNS),
        version().alias("review_source_version"),
    )
    reviewable = (
        artifacts.filter(is_current & (label("docket_support_status") == "supported"))
        .dropna(subset="final_total_offense_level")
        .select("docket_id", "queue_label", "final_total_offense_level")
    )
    is_carried_forward = coalesce(
        col("review_source_version") != review_version, lit(False)
    )
    return salted_lookup_join(reviewable, reviews, ["docket_id"]).withColumn(
        "carried_forward", is_carried_forward
    )


def has_reviewer_and_token() -> Column:
    """Check whether a call has a non-blank reviewer name and claim token."""
    return has_text("reviewer_name") & has_text("claim_token")


def assign_claims(
    calls: DataFrame, queue: DataFrame, now: str, lease_minutes: int = LEASE_MINUTES
) -> DataFrame:
    """Return one row per requesting token, with its ``status`` (kept, assigned or none) and ``docket_id``.

    A token with an unexpired claim keeps it. The remaining tokens are numbered by first call and the available
    dockets by hash. The two are then joined on row number, so no docket is assigned to two reviewers.
    """
    valid_calls = calls.filter(has_reviewer_and_token()).withColumns(
        {name: trim_whitespace(name) for name in ("claim_token", "reviewer_name")}
    )
    first_calls = first_per_key(valid_calls, ["claim_token"], ["called_at", "call_id"])
    lease_cutoff = iso_timestamp(lit(now)) - expr(f"interval {lease_minutes:d} minutes")
    is_unexpired = iso_timestamp("claimed_at_utc") >= lease_cutoff
    is_claimed = coalesce(
        expr("claim_status = 'claimed' and reviewer_name != ''") & is_unexpired,
        lit(False),
    )
    active_claims = (
        queue.filter(is_claimed)
        .groupBy("claim_token")
        .agg(F.min("docket_id").alias("docket_id"))
    )
    available = (
        queue.filter(~is_claimed & ~col("claim_status").eqNullSafe("completed"))
        .select("docket_id")
        .distinct()
    )
    requests_and_dockets = [
        first_calls.drop("docket_id")
        .join(active_claims, "claim_token", "left")
        .selectExpr(
            "if(docket_id is null, 'waiting', 'kept') as line",
            "unix_micros(called_at) as turn",
            "call_id",
            "claim_token",
            "reviewer_name",
            "docket_id",
        ),
        available.selectExpr(
            "'free' as line", "xxhash64(docket_id) as turn", "docket_id"
        ),
    ]
    ranked = with_row_number(
        union_by_name(requests_and_dockets), ["line"], ["turn", "call_id", "docket_id"]
    )
    ranked_dockets = ranked.filter("line = 'free'").selectExpr(
        "'waiting' as line", "position", "docket_id as offered"
    )
    return (
        ranked.filter("line != 'free'")
        .join(ranked_dockets, ["line", "position"], "left")
        .selectExpr(
            "claim_token",
            "reviewer_name",
            "case when line = 'kept' then 'kept' when offered is null then 'none' else 'assigned' end as status",
            "coalesce(docket_id, offered) as docket_id",
        )
    )


def build_claim_rows(
    assignments: DataFrame, queue: DataFrame, review_version: int, now: str
) -> DataFrame:
    """Convert assignments to decision rows claimed at ``now``, preserving any notes from an earlier reviewer."""
    drafts = queue.select(
        "docket_id", *(or_empty(name).alias(name) for name in DRAFT_COLUMNS)
    ).distinct()
    claim = {
        "claim_status": "claimed",
        "claimed_at_utc": now,
        "updated_at_utc": now,
        "review_version": review_version,
    }
    claimed = assignments.drop("status").join(drafts, "docket_id")
    return claimed.withColumns({name: lit(value) for name, value in claim.items()})
