"""Independent reference implementations of the clinical queries in DuckDB SQL."""

from casewright.functions.duckdb_sql import LF, SPACE, trim

_LOG_LINES = rf"""
with logs as (
    select distinct file_path[:-13] as edition, content from source_files
    where regexp_full_match(file_path, 'manuals/[^/]+/[0-9]+/addenda\.txt')
), lines as (
    select edition, line_number, {trim("raw")} as line,
        regexp_extract(line, '^(Add|Delete|Revise from|Revise to):(.*)', ['verb', 'rest']) as said
    from logs, unnest(string_split(content, {LF})) with ordinality as numbered(raw, line_number)
)"""

ADDENDA_CONTROL_TOTALS = f"""
{_LOG_LINES}
select edition, total, (count(*) filter (said.verb = verb))::int as counted,
    try_cast(last(regexp_extract(line, '[0-9]+') order by line_number)
        filter (regexp_full_match(line, '[0-9]+{SPACE}+' || total)) as int) as stated,
    case when stated is null then 'unstated' when stated = counted then 'agrees' else 'differs' end as status
from lines, (values ('additions', 'Add'), ('deletions', 'Delete'), ('revisions', 'Revise to')) as totals(total, verb)
group by edition, total
"""

ADDENDA_CHANGES = rf"""
{_LOG_LINES}, changes as (
    select edition, line_number, replace(lower(said.verb), ' ', '_') as kind,
        upper(replace(nullif(string_split_regex({trim("said.rest")}, '{SPACE}')[1], ''), '.', '')) as code
    from lines where said.verb <> ''
), revisions as (
    select edition, line_number, lag(kind) over log as kind_before, lag(code) over log as code_before,
        lead(kind) over log is null as is_last
    from changes where kind like 'revise%' and code is not null
    window log as (partition by edition order by line_number)
)
select edition, try_cast(split_part(edition, '/', 3) as int) as source_year, line_number::int as line_number, kind,
    code,
    case when code is null then 'no_code'
         when kind = 'revise_to' and kind_before = 'revise_from' and code_before <> code then 'mismatch'
         when kind = 'revise_from' and is_last then 'unclosed' end as fault
from changes left join revisions using (edition, line_number)
"""

_COHORT_STAGES = rf"""
with changed as (
    select distinct code from ({ADDENDA_CHANGES}) where source_year between 2018 and 2020 and code is not null
), counted as (
    select hadm_id, seq_num, upper(replace({trim("icd_code")}, '.', '')) as code
    from diagnoses where icd_version = 10 and hadm_id is not null
), stable as (
    select hadm_id, list(code order by seq_num nulls first, code nulls first) as output_icd_codes from counted
    where hadm_id not in (select hadm_id from counted join changed using (code)) group by hadm_id
), timed as (
    select hadm_id, subject_id, try_cast(dischtime as timestamp) as dischtime from admissions
    where regexp_matches(dischtime, '^\d{{4}}-\d\d-\d\d($|[T ]\d\d:\d\d)')
), in_range as (
    select hadm_id, subject_id, dischtime, year(dischtime) - anchor_year as shift,
        (try_cast(regexp_extract(anchor_year_group, '\d{{4}}') as int) + shift)::int as real_discharge_year_min,
        (try_cast(regexp_extract(anchor_year_group, '.*(\d{{4}})', 1) as int) + shift)::int as real_discharge_year_max
    from timed join patients using (subject_id)
    where real_discharge_year_min >= 2017 and real_discharge_year_max <= 2019
    qualify row_number() over (partition by hadm_id order by dischtime desc, subject_id) = 1
), notes as (
    select hadm_id, note_id, text as input_text from discharge_notes
    qualify row_number() over (partition by hadm_id order by note_seq nulls last, note_id) = 1
)
"""

STRICT_COHORT = f"""
{_COHORT_STAGES}
select hadm_id, subject_id, note_id, input_text, output_icd_codes, dischtime,
    real_discharge_year_min, real_discharge_year_max
from in_range join stable using (hadm_id) join notes using (hadm_id)
"""

COHORT_FUNNEL = f"""
{_COHORT_STAGES}
select (select count(*) from changed) as ignore_code_count, (select count(*) from in_range) as in_year_range,
    (select count(*) from stable) as after_ignore_filter, count(*) as after_both_filters, count(note_id) as with_note,
    count(*) - count(note_id) as without_note, count(note_id) as final_rows
from in_range join stable using (hadm_id) left join notes using (hadm_id)
"""

REQUESTED_CASES = f"""
with calls as (
    select distinct call_id, called_at,
        regexp_extract(argument, '(?s)^([^:]*):([^:]*):(.*)', ['stay', 'patient', 'note']) as part
    from service_calls where tool = 'code_case'
), named as (
    select call_id, called_at,
        try_cast(regexp_extract({trim("part.stay")}, '^[0-9]+$') as bigint) as hadm_id,
        try_cast(regexp_extract({trim("part.patient")}, '^[0-9]+$') as bigint) as subject_id,
        {trim("part.note")} as note_id
    from calls where hadm_id is not null and subject_id is not null and note_id <> ''
), resolved as (
    select named.*, input_text,
        case when row_number() over (partition by hadm_id, subject_id, note_id order by called_at, call_id) > 1
            then 'repeated'
             when input_text is null then 'missing' else 'found' end as outcome
    from named left join ({STRICT_COHORT}) using (hadm_id, subject_id, note_id)
)
select call_id, coalesce(outcome, 'invalid') as status, hadm_id, subject_id, note_id,
    if(outcome = 'found', row_number() over (partition by outcome order by called_at, call_id), null) as position,
    if(outcome = 'found', input_text, null) as input_text
from calls left join resolved using (call_id, called_at)
"""
