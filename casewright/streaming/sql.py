"""DuckDB batch queries that define the expected final contents of the streaming tables."""

from casewright.evaluation.sql import CODING_SCORES
from casewright.functions.duckdb_sql import (
    filled,
    try_parse_json,
    members,
    trim,
    lenient_integer_at,
)
from casewright.traces.sql import REVIEW_TRACES, DISTINCT_TRACES


def _to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


INGESTED_DOCUMENTS = f"""
with exports as (
    select distinct file_path, modified_at, {try_parse_json("content")} as export from source_files
    where file_path like 'cases/text/%.docintel.json'
)
select file_path, nullif(regexp_extract(file_path, '^cases/text/([0-9]+)/', 1), '') as docket_id,
    {_to_utc("modified_at")} as modified_at,
    case when docket_id is null then 'bad_docket' when export is null then 'unreadable' else 'ingested' end as status,
    if(status = 'ingested', len({members("export", "$.pages")})::int, null) as page_count,
    if(status = 'ingested', {trim("coalesce(export ->> 'full_text', '')")}, null) as text
from exports
"""

LIVE_ARTIFACTS = f"""
with answers as (
    select * from {REVIEW_TRACES} where attempt <= 3 and status = 'parsed'
    qualify row_number() over (partition by docket_id, experiment order by request_time desc, trace_id desc) = 1
)
select docket_id, analysis.trace_id as stage1_trace_id, facts.trace_id as stage2_trace_id,
    {_to_utc("greatest(analysis.request_time, facts.request_time)")} as updated_at,
    coalesce(analysis.answer ->> 'docket_support_status', '') as docket_support_status,
    {lenient_integer_at("analysis.answer", "$.final_total_offense_level")} as final_total_offense_level,
    len({members("facts.answer", "$.case_facts")})::int as case_facts_count
from answers as analysis join answers as facts using (docket_id)
where analysis.experiment = 'review_stage1' and facts.experiment = 'review_stage2'
"""

RUN_THROUGHPUT = f"""
select time_bucket(interval 15 minutes, {_to_utc("request_time")}) - to_minutes(15 * earlier) as window_start, experiment,
    count(*) as trace_count, count(*) filter (state = 'OK') as ok_count,
    count(*) filter (state <> 'OK') as failed_count,
    count(*) / 60 as traces_per_minute, avg(execution_duration_ms) / 1000 as mean_seconds
from {DISTINCT_TRACES}, unnest([0, 1, 2, 3]) as slides(earlier) group by all
"""

REVIEWER_SESSIONS = f"""
with calls as (
    select distinct call_id, {_to_utc("called_at")} as moment, tool, {trim("reviewer_name")} as reviewer_name,
        nullif({trim("docket_id")}, '') as docket_id
    from service_calls where tool in ('claim', 'claim_next', 'release', 'submit') and {filled("reviewer_name")}
), gaps as (
    select *, moment - lag(moment) over (partition by reviewer_name order by moment) > interval 45 minutes as opens
    from calls
), sessions as (
    select *, count(*) filter (opens) over (partition by reviewer_name order by moment) as session from gaps
)
select reviewer_name, min(moment) as session_start, max(moment) as session_end, count(*) as call_count,
    count(*) filter (tool = 'submit') as submit_count, count(distinct docket_id) as docket_count
from sessions group by reviewer_name, session
"""

LIVE_SCORES = f"""
select run_id, experiment, count(*) as row_count, count(*) filter (status = 'error') as error_count,
    avg("precision") as mean_precision, avg(recall) as mean_recall, avg(primary_correct::int) as primary_accuracy,
    {_to_utc("max(request_time)")} as last_request_time
from ({CODING_SCORES}) join (select trace_id, request_time from {DISTINCT_TRACES}) using (trace_id)
where run_id is not null group by run_id, experiment
"""
