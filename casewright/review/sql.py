"""Independent reference implementations of the relational review queries in DuckDB SQL."""

from casewright.functions.duckdb_sql import filled, label, trim

_COMPLETED = f"{label('claim_status')} = 'completed'"
_APPROVED_DOCKETS = f"""(
    select distinct docket_id from review_decisions
    where {filled("docket_id")} and {_COMPLETED} and {label("review_decision")} = 'approved'
)"""
_USABLE = (
    f"{filled('input_case_facts_text')} and ground_truth_offense_level is not null"
)

IS_LATEST_ROW = """row_number() over (
    partition by docket_id order by review_version desc, reviewed_at_utc desc, updated_at_utc desc,
    generated_at_utc desc,
        source_run_id desc, input_case_facts_text desc, ground_truth_offense_level desc
) = 1"""

APPROVED_RELEASE = f"""
select docket_id, input_case_facts_text as input, ground_truth_offense_level as output
from review_dataset join {_APPROVED_DOCKETS} using (docket_id) where {_USABLE} qualify {IS_LATEST_ROW}
"""

RELEASE_AUDIT = f"""
select docket_id, count(review_dataset.docket_id) as dataset_rows, count(*) filter ({_USABLE}) as usable_rows,
    greatest(usable_rows - 1, 0) as duplicate_rows, if(usable_rows > 0, 'released', 'missing_usable_row') as status
from {_APPROVED_DOCKETS} left join review_dataset using (docket_id) group by docket_id
"""

SYNCED_DECISIONS = f"""
with verdicts as (
    select docket_id, {trim("review_decision")} as verdict, '2025-03-01T00:00:00+00:00' as run_at,
        {trim("coalesce(nullif(reviewer_name, ''), 'anonymous_reviewer')")} as reviewer
    from review_decisions where review_version = 4 and {_COMPLETED} and {filled("review_decision")}
        and {filled("docket_id")}
)
select docket_id, verdict is not null as synced, coalesce(lower(verdict) = 'approved', approved) as approved,
    coalesce(verdict, review_decision) as review_decision, coalesce(reviewer, approved_by) as approved_by,
    coalesce(run_at, reviewed_at_utc) as reviewed_at_utc, coalesce(run_at, updated_at_utc) as updated_at_utc
from review_dataset left join verdicts using (docket_id) where review_version = 4
"""

REVIEW_QUEUE = f"""
with reviews as (
    select docket_id, reviewer_name, claim_status, claim_token, claimed_at_utc, review_decision,
        coalesce(review_version, 0) as review_source_version
    from review_decisions where review_version = 4 or {_COMPLETED}
    qualify row_number() over (partition by docket_id order by review_source_version = 4 desc, review_version desc) = 1
)
select docket_id, queue_label, final_total_offense_level, reviews.* exclude (docket_id),
    coalesce(review_source_version <> 4, false) as carried_forward
from review_artifacts left join reviews using (docket_id)
where review_version = 4 and {label("docket_support_status")} = 'supported' and final_total_offense_level is not null
"""
