"""Independent DuckDB SQL reference implementations of the evaluation queries."""

from casewright.functions.duckdb_sql import filled, try_parse_json, normalise_code, trim
from casewright.manuals.sql import MANUAL_EDITIONS
from casewright.review.sql import APPROVED_RELEASE, IS_LATEST_ROW
from casewright.traces.sql import PARSED_REPLIES, DISTINCT_TRACES


def _filter_valid_docket_ids(table: str, condition: str = "true") -> str:
    predicate = f"{filled('docket_id')} and {condition}"
    return f"(select * replace ({trim('docket_id')} as docket_id) from {table} where {predicate})"


_STRICT, _ACCEPTANCE, _YEAR_MAP = (
    _filter_valid_docket_ids("docket_lookups", f"origin = '{origin}'")
    for origin in ("strict", "acceptance", "year_map")
)

_PREDICTIONS = f"""(
    select trace_id, experiment, run_id, hadm_id, {trim("docket_id")} as docket_id, predicted_codes, predicted_level,
        if(status in ('parsed', 'budget_exhausted'), 'ok', 'error') as status
    from {DISTINCT_TRACES} join ({PARSED_REPLIES}) using (trace_id)
)"""

CODING_SCORES = f"""
with labels as (
    select hadm_id, list(code order by seq_num nulls first, code) as expected
    from (select *, {normalise_code("icd_code")} as code from diagnoses) where icd_version = 10 and code <> ''
    group by hadm_id
)
select trace_id, experiment, run_id, hadm_id, status,
    len(list_intersect(predicted_codes, expected))::int as true_positive_count,
    true_positive_count / greatest(list_unique(predicted_codes), 1) as "precision",
    true_positive_count / list_unique(expected) as recall,
    if(true_positive_count = 0, 0, 2 * "precision" * recall / ("precision" + recall)) as f1,
    "precision" = 1 and recall = 1 as exact_match,
    coalesce(predicted_codes[1] = expected[1], false) as primary_correct,
    list_sort(list_distinct([code for code in expected if not list_contains(predicted_codes, code)])) as missed_codes,
    list_sort(list_distinct([code for code in predicted_codes if not list_contains(expected, code)]))
        as unexpected_codes
from {_PREDICTIONS} join labels using (hadm_id) where starts_with(experiment, 'coding_')
"""

CODING_RUN_SUMMARIES = f"""
select experiment, run_id, count(*) as row_count, count(*) filter (ok) as ok_count,
    count(*) filter (not ok) as error_count,
    coalesce(avg("precision") filter (ok), 0) as ok_precision, coalesce(avg(recall) filter (ok), 0) as ok_recall,
    coalesce(avg(exact_match::int) filter (ok), 0) as ok_exact_rate,
    coalesce(avg(primary_correct::int) filter (ok), 0) as ok_primary_accuracy,
    avg("precision") as all_precision, avg(recall) as all_recall, avg(exact_match::int) as all_exact_rate,
    avg(primary_correct::int) as all_primary_accuracy
from (select *, status = 'ok' as ok from ({CODING_SCORES})) group by experiment, run_id
"""

CODE_CONFUSION = f"""
with judged as (
    select experiment, missed_codes, unexpected_codes, unnest(list_distinct(predicted_codes || missed_codes)) as code
    from ({CODING_SCORES}) as scores join ({PARSED_REPLIES}) using (trace_id) where scores.status = 'ok'
), counted as (
    select experiment, code, count(*) filter (list_contains(missed_codes, code)) as missed,
        count(*) filter (list_contains(unexpected_codes, code)) as unexpected, count(*) - missed - unexpected as correct
    from judged group by experiment, code
)
select experiment, code, correct, missed, unexpected,
    correct / greatest(correct + unexpected, 1) as "precision", correct / greatest(correct + missed, 1) as recall
from counted
"""


def _variant_metrics(condition: str) -> str:
    return f"""count(*) filter ({condition}) as case_count,
        coalesce(avg(f1) filter (({condition}) and status = 'ok'), 0) as mean_f1,
        coalesce(avg(recall) filter (({condition}) and status = 'ok'), 0) as mean_recall,
        coalesce(avg(coalesce(execution_duration_ms, 0) / 1000) filter (({condition}) and status = 'ok'), 0)
            as mean_seconds"""


_VARIANT_RANK = """row_number() over (
    partition by run_id order by round(mean_f1, 9) desc, round(mean_recall, 9) desc, round(mean_seconds, 9),
    prompt_variant
)::int"""

VARIANT_RANKING = f"""
with swept as (
    select *, dense_rank() over (partition by run_id order by hadm_id) <= 3 as screens
    from ({CODING_SCORES}) join (select trace_id, prompt_variant, execution_duration_ms from {DISTINCT_TRACES}) using (trace_id)
    where prompt_variant is not null and run_id is not null
), screened as (
    select run_id, prompt_variant, {_VARIANT_RANK} as stage1_rank
    from (select run_id, prompt_variant, {_variant_metrics("screens")} from swept group by all)
), measured as (
    select run_id, prompt_variant, stage1_rank, stage1_rank <= 2 as finalist,
        {_variant_metrics("screens or stage1_rank <= 2")}
    from swept join screened using (run_id, prompt_variant) group by all
)
select *, {_VARIANT_RANK} as final_rank from measured
"""

SENTENCING_CASES = f"""
with years as (
    select * from {_YEAR_MAP} qualify row_number() over (partition by docket_id
        order by case_year desc, lookup_status desc) = 1
), cases as (
    select 'strict' as shape, docket_id, case_year, null as year_status, case_facts_summary as facts,
        offense_level_total as level
    from {_STRICT} where facts is not null and level is not null
    qualify row_number() over (partition by docket_id, case_year order by government_sm_doc_id, facts, level) = 1
    union all
    select 'release', docket_id, case_year, coalesce(nullif(lookup_status, ''), 'missing'), input, output::varchar
    from ({APPROVED_RELEASE}) left join years using (docket_id)
)
select shape, row_number() over (partition by shape order by case_year, docket_id) as position, docket_id, case_year,
    year_status, {trim("facts")} as case_summary, {trim("level")} as expected_level
from cases
"""

CASE_SOURCE = rf"""
with classified as (
    select docket_id, case_year, acceptance_of_responsibility as flag, lookup_status as classification_status
    from {_ACCEPTANCE}
    qualify row_number() over (partition by docket_id, case_year order by flag desc, lookup_status) = 1
), cases as (
    select *, coalesce({try_parse_json("charges_or_offense_json", "ARRAY")} ->> '$[*]',
        string_split_regex(charges_or_offense_json, '[\n,;|]'), []) as pieces
    from {_STRICT}
)
select docket_id, case_year, government_sm_doc_id,
    coalesce(flag, acceptance_of_responsibility) as acceptance_of_responsibility,
    classification_status, [{trim("piece")} for piece in pieces if {filled("piece")}] as charges
from cases left join classified using (docket_id, case_year)
"""

RESOLVED_YEARS = f"""
with sourced as (
    select docket_id, count(distinct case_year) as years, min(case_year) as only_year,
        first({{'memo': government_sm_doc_id, 'flag': acceptance_of_responsibility}}
              order by government_sm_doc_id, acceptance_of_responsibility desc) as first_row
    from ({CASE_SOURCE}) group by docket_id
), dated as (
    select docket_id,
        case when years = 1 then 'matched' when years is not null then 'ambiguous'
             when mapped_year is not null then 'mapped' else 'missing' end as year_status,
        case year_status when 'matched' then only_year when 'mapped' then mapped_year end as case_year,
        if(years = 1, first_row.memo, null) as government_sm_doc_id, if(years = 1, first_row.flag, null) as own_flag
    from (select distinct docket_id from {_filter_valid_docket_ids("review_dataset")})
    left join sourced using (docket_id)
    left join (select docket_id, max(case_year) as mapped_year from {_YEAR_MAP} group by docket_id) using (docket_id)
), voted as (
    select dated.*, list(distinct flag) filter (flag is not null and voted_year = case_year) as of_year,
        list(distinct flag) filter (flag is not null) as of_docket
    from dated left join (select docket_id, case_year as voted_year, acceptance_of_responsibility as flag
        from {_ACCEPTANCE})
    using (docket_id) group by all
)
select docket_id, year_status, case_year, government_sm_doc_id,
    case when own_flag is not null then 'case_source'
         when len(of_year) = 1 then 'acceptance_table_exact_year'
         when len(of_year) = 2 then 'acceptance_table_exact_year_conflict'
         when len(of_docket) = 1 then 'acceptance_table_unique_docket'
         when len(of_docket) = 2 then 'acceptance_table_conflict'
         else 'missing' end as acceptance_status,
    case acceptance_status when 'case_source' then own_flag when 'acceptance_table_exact_year' then of_year[1]
         when 'acceptance_table_unique_docket' then of_docket[1] end as acceptance_of_responsibility
from voted
"""

REVIEW_CASES = f"""
select docket_id, input_case_facts_text, ground_truth_offense_level::varchar as expected_level, case_year, year_status,
    acceptance_of_responsibility,
    coalesce(case_year in (select source_year from ({MANUAL_EDITIONS}) where has_sentencing_export), false)
        as supported_year,
    coalesce('{{"acceptance_of_responsibility":' || acceptance_of_responsibility || '}}', '') as prompt_context
from {_filter_valid_docket_ids("review_dataset", "review_version = 4")} join ({RESOLVED_YEARS}) using (docket_id)
where input_case_facts_text is not null and ground_truth_offense_level is not null qualify {IS_LATEST_ROW}
"""

RETRIEVAL_LEVEL_SCORES = f"""
with cases as (
    select * from ({SENTENCING_CASES}) where shape = 'strict'
    qualify position = min(position) over (partition by docket_id)
)
select trace_id, experiment, run_id, docket_id, case_year, status, expected_level, predicted_level,
    predicted_level is not null as non_empty, expected_level <> '' as evaluated,
    evaluated and predicted_level is not distinct from expected_level as exact_match
from {_PREDICTIONS} join cases using (docket_id) where experiment in ('sentencing_rag', 'sentencing_agentic')
"""

TOOL_LEVEL_SCORES = f"""
select trace_id, run_id, docket_id, case_year, year_status, acceptance_of_responsibility, supported_year, status,
    expected_level, predicted_level, predicted_level is not distinct from expected_level as exact_match
from {_PREDICTIONS} join ({REVIEW_CASES}) using (docket_id) where experiment = 'sentencing_tools'
"""

SENTENCING_RUN_SUMMARIES = f"""
select experiment, run_id, count(*) as row_count, count(*) filter (status = 'error') as error_count,
    count(predicted_level) / count(*) as non_empty_rate, avg(exact_match::int) as exact_match_rate,
    avg(abs(try_cast(predicted_level as decimal(18, 2))::double - try_cast(expected_level as decimal(18, 2))))
        as mean_level_error
from (
    from ({RETRIEVAL_LEVEL_SCORES})
    union all by name select *, 'sentencing_tools' as experiment from ({TOOL_LEVEL_SCORES})
) group by experiment, run_id
"""

BASELINE_RESULTS = f"""
with scores as (
    select trace_id, status, exact_match, "precision", recall, primary_correct from ({CODING_SCORES})
    union all by name select trace_id, status, exact_match from ({RETRIEVAL_LEVEL_SCORES})
    union all by name select trace_id, status, exact_match from ({TOOL_LEVEL_SCORES})
)
select experiment, count(distinct run_id) as run_count, count(*) as row_count,
    count(*) filter (status = 'error') as error_count,
    avg(exact_match::int) as exact_match_rate, avg("precision") as mean_precision, avg(recall) as mean_recall,
    avg(primary_correct::int) as primary_accuracy
from scores join {DISTINCT_TRACES} using (trace_id) where prompt_variant is null group by experiment
"""
