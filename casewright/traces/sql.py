"""DuckDB SQL reference implementations of the trace queries, used to verify their results independently."""

from casewright.functions.duckdb_sql import (
    LF,
    filled,
    try_parse_json,
    members,
    normalise_code,
    truncate,
    trim,
)

DISTINCT_TRACES = (
    "(select * from agent_traces qualify row_number() over (partition by trace_id) = 1)"
)

_REPLY_JSON_TEXT = r"regexp_extract(reply, '(?s)\{.*\}')"
TRACES_WITH_ANSWERS = f"""(
    select *, if(state = 'OK', {try_parse_json(_REPLY_JSON_TEXT)}, null) as answer,
        case when state = 'STEP_LIMIT' and ends_with(experiment, '_agentic') then 'budget_exhausted'
             when state <> 'OK' then 'failed' when answer is null then 'unparsed' else 'parsed' end as status
    from {DISTINCT_TRACES}
)"""

PARSED_REPLIES = rf"""
with raw as (
    select *, experiment = 'sentencing_tools' as uses_tools, answer ->> '$.predicted_icd_codes' as written,
        coalesce({try_parse_json("written", "ARRAY")} ->> '$[*]', string_split_regex(written, '[,;|\r\n]'), []) as codes,
        answer -> if(uses_tools, '$.justifications', '$.supporting_evidence') as reasons
    from {TRACES_WITH_ANSWERS}
)
select trace_id, status,
    [{normalise_code("code")} for code in codes if {normalise_code("code")} <> ''] as predicted_codes,
    if(uses_tools,
       try_cast(regexp_extract({trim("answer ->> '$.offense_level'")}, '^[+-]?[0-9]+$') as hugeint)::varchar,
       nullif({trim("answer ->> '$.predicted_offense_level_total'")}, '')) as predicted_level,
    [{trim("reason ->> '$'")} for reason in {members("reasons", "$")} if {filled("reason ->> '$'")}] as evidence
from raw
"""

_EXPLODED_SPANS = f"""(
    select trace_id, experiment, execution_duration_ms, listed_at, span,
        row_number() over (partition by trace_id order by span.start_time_unix_nano nulls first, listed_at)::int
            as span_order,
        coalesce(nullif(trim(span.span_type, '"'), ''), 'UNKNOWN') as span_type
    from {DISTINCT_TRACES}, unnest(spans) with ordinality as listed(span, listed_at)
)"""

TRACE_SPANS = f"""
with spans as (
    select *, {try_parse_json("span.token_usage")} as usage, {try_parse_json("span.metadata")} as details from {_EXPLODED_SPANS}
), parents as (
    select trace_id, span.span_id as id, last(span.name order by listed_at) as parent_name from spans group by all
)
select spans.trace_id, span_order, span.span_id, span.name, span_type, parent_name,
    (span.end_time_unix_nano - span.start_time_unix_nano) / 1e9 as duration_seconds,
    coalesce(length(span.inputs), 0)::int as input_chars, coalesce(length(span.outputs), 0)::int as output_chars,
    coalesce(usage ->> 'input_tokens', usage ->> 'prompt_tokens')::bigint as prompt_tokens,
    coalesce(usage ->> 'output_tokens', usage ->> 'completion_tokens')::bigint as completion_tokens,
    (usage ->> 'total_tokens')::bigint as total_tokens, (details ->> 'step')::int as step, details ->> 'node' as node
from spans left join parents on parents.trace_id = spans.trace_id and id = span.parent_span_id
"""

SPAN_TYPE_BREAKDOWN = f"""
select trace_id, span_type, count(*) as span_count, coalesce(sum(duration_seconds), 0) as total_seconds,
    avg(duration_seconds) as mean_seconds, max(duration_seconds) as max_seconds,
    sum(input_chars)::bigint as total_input_chars, sum(output_chars)::bigint as total_output_chars,
    if(execution_duration_ms > 0, total_seconds / (execution_duration_ms / 1000), null) as share_of_trace
from ({TRACE_SPANS}) join {DISTINCT_TRACES} using (trace_id) group by trace_id, span_type, execution_duration_ms
"""

MODEL_CALL_GROWTH = f"""
with spans as (
    select *, span_type = 'CHAT_MODEL' as model, span_type = 'TOOL' as tool,
        model and row_number() over (partition by trace_id, span_type order by span_order) <= 5 as early,
        model and row_number() over (partition by trace_id, span_type order by span_order desc) <= 5 as late
    from ({TRACE_SPANS})
)
select trace_id, (count(*) filter (model))::int as model_calls, (count(*) filter (tool))::int as tool_calls,
    coalesce(sum(duration_seconds) filter (model), 0) as model_seconds,
    coalesce(sum(duration_seconds) filter (tool), 0) as tool_seconds,
    avg(input_chars) filter (early) as early_input_chars, avg(input_chars) filter (late) as late_input_chars,
    avg(duration_seconds) filter (early) as early_seconds, avg(duration_seconds) filter (late) as late_seconds,
    avg(total_tokens) filter (early) as early_tokens, avg(total_tokens) filter (late) as late_tokens,
    coalesce(late_input_chars - early_input_chars > 1e-9, false) as inputs_grow,
    coalesce(late_seconds - early_seconds > 1e-9, false) as calls_slow_down
from spans group by trace_id having model_calls > 0
"""

HEAVIEST_SPANS = f"""
with spans as ({TRACE_SPANS}), measured as (
    select *, 'duration_seconds' as measure, duration_seconds as amount, 20 as wanted from spans
    union all
    select *, 'completion_tokens', completion_tokens, 3 from spans where span_type = 'CHAT_MODEL'
)
select trace_id, measure, row_number() over (partition by trace_id, measure order by amount desc, span_order)::int
    as rank,
    span_order, name, span_type, amount
from measured where amount is not null qualify rank <= wanted
"""

MODEL_CALL_OUTPUTS = f"""
with calls as (
    select trace_id, span_order, {try_parse_json("span.outputs")} -> '$.choices[0]' as choice,
        {members("choice", "$.message.tool_calls")} as tools, coalesce(choice ->> '$.message.content', '') as content
    from {_EXPLODED_SPANS} where span_type = 'CHAT_MODEL'
)
select trace_id, span_order, choice ->> 'finish_reason' as finish_reason, len(tools)::int as tool_call_count,
    [name for name in [tool ->> '$.function.name' for tool in tools] if name is not null] as tool_names,
    coalesce(list_sum([length(concat(tool ->> '$.function.name', tool ->> '$.function.arguments')) for tool in tools]),
        0)::int
        as tool_argument_chars,
    length(content)::int as content_chars, content <> '' as has_text, left(content, 1000) as content_preview
from calls
"""

TRACE_SUMMARIES = f"""
select trace_id, run_id, state, execution_duration_ms,
    (coalesce([span for span in spans if coalesce(span.parent_span_id, '') = ''][1], spans[1])).name as root_span_name,
    coalesce(len(spans), 0)::int as span_count, coalesce(len(assessments), 0)::int as assessment_count,
    {truncate("reply", 160)} as response_preview
from {DISTINCT_TRACES}
"""

TRACE_ASSESSMENTS = f"""
select trace_id, place::int as position, run_id, given.assessment_id, given.name, given.value, given.source_type,
    given.source_id, given.span_id, {truncate("given.rationale", 200)} as rationale, given.valid, given.error
from {DISTINCT_TRACES}, unnest(assessments) with ordinality as listed(given, place)
"""

AGENT_MESSAGES = f"""
with listed as (
    select trace_id, place, said, len({members("said", "$.tool_calls")})::int as tool_call_count,
        [if(json_type(part) = 'VARCHAR', part ->> '$', part ->> 'text') for part in {members("said", "$.content")}]
            as parts
    from {DISTINCT_TRACES}, unnest({try_parse_json("messages_json", "ARRAY")} -> '$[*]') with ordinality as each(said, place)
)
select trace_id, place::int as position,
    coalesce(nullif(said ->> 'type', ''), nullif(said ->> 'role', ''), 'message') as message_type,
    said ->> 'name' as name,
    coalesce(if(json_type(said, '$.content') = 'ARRAY',
                array_to_string([part for part in parts if part <> ''], {LF}), said ->> 'content'), '') as content,
    tool_call_count, (sum(tool_call_count) over (partition by trace_id))::bigint as trace_tool_calls
from listed
"""

REVIEW_TRACES = f"""(
    select * replace ({trim("docket_id")} as docket_id) from {TRACES_WITH_ANSWERS}
    where experiment in ('review_stage1', 'review_stage2') and {filled("docket_id")}
)"""

RETRY_OUTCOMES = f"""
with recursive tried as (
    select run_id, experiment, docket_id, attempt, trace_id, status = 'parsed' as succeeded, error
    from {REVIEW_TRACES} where run_id is not null and attempt <= 3
    qualify row_number() over (partition by run_id, experiment, docket_id, attempt order by trace_id) = 1
), used as (
    select * from tried where attempt = 1
    union all
    select tried.* from used join tried using (run_id, experiment, docket_id)
    where not used.succeeded and tried.attempt = used.attempt + 1
)
select run_id, experiment, docket_id, attempt as attempts_used, if(succeeded, 'ok', 'error') as status, trace_id,
    if(succeeded, null, coalesce(error, 'unparsed')) as error
from used qualify attempt = max(attempt) over (partition by run_id, experiment, docket_id)
"""

RUN_PROGRESS = f"""
with runs as (
    select run_id, count(distinct docket_id) as processed, count(*) as attempts,
        count(*) filter (state <> 'OK') as failed_attempts,
        (max(epoch_us(request_time) + 1000 * greatest(execution_duration_ms, 0)) - min(epoch_us(request_time))) // 1000
            as elapsed_ms,
        elapsed_ms * greatest(1500 - processed, 0) // processed // 1000 as remaining
    from {REVIEW_TRACES} where run_id is not null group by run_id
)
select * exclude (remaining), if(elapsed_ms > 0, processed / (elapsed_ms / 60000), 0) as dockets_per_minute,
    printf('%02d:%02d:%02d', remaining // 3600, remaining // 60 % 60, remaining % 60) as eta
from runs
"""
