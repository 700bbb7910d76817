"""Independent reference implementations of the search queries in DuckDB SQL, using brute-force comparison."""

from casewright.functions.duckdb_sql import LF, filled, label, trim

_SOURCES = "['guidelines', 'tabular', 'index', 'ussg', 'usc_title18']"

BALANCED_SELECTION = f"""
with per_source as (
    select *, row_number() over (partition by index_name, source_type order by source_path, chunk_id)::int
        as source_rank
    from search_chunks qualify source_rank <= 50
)
select chunk_id, index_name, source_type, source_rank, row_number() over (
    partition by index_name order by list_position({_SOURCES}, source_type) nulls last, source_type, source_rank
)::int as position
from per_source qualify position <= 120
"""

CHUNK_STATS = """
with grouped as (
    select index_name, text, 'total' as level, 'all' as group_value from search_chunks
    union all select index_name, text, 'source', source_type from search_chunks
    union all select index_name, text, 'year', source_year::varchar from search_chunks where source_year is not null
)
select index_name, level, group_value, count(*) as chunk_count,
    sum(greatest(ceil(length(text) / 4), 1))::bigint as estimated_tokens,
    estimated_tokens * 0.13e0 / 1e6 as estimated_cost
from grouped group by index_name, level, group_value
"""

_REQUESTS = f"""(
    select call_id, index_name, argument, query_vector, source_year as wanted_year,
        nullif({label("source_type")}, '') as wanted_type, greatest(least(coalesce(max_rows, 8), 8), 1) as k,
        case when not {filled("argument")} then 'blank_query'
             when wanted_type is not null and not list_contains({_SOURCES}, wanted_type) then 'unknown_source_type' end
                 as fault
    from service_calls where tool = 'search' qualify row_number() over (partition by call_id) = 1
)"""

_MATCHES_FILTERS = """fault is null and (wanted_type is null or wanted_type = source_type)
    and (wanted_year is null or wanted_year = source_year)"""
_RANK = "row_number() over (partition by call_id order by round(score, 9) desc, chunk_id)::int as rank"


def _tokenize(text: str) -> str:
    return rf"[lower(word) for word in regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{N}}]+')]"


def _is_valid_vector(vector: str) -> str:
    finite_count, nonzero_count = (
        f"len([x for x in {vector} if {predicate}])"
        for predicate in ("isfinite(x)", "x <> 0")
    )
    return f"len({vector}) = 32 and {finite_count} = 32 and {nonzero_count} > 0"


def _dot(left: str, right: str) -> str:
    return f"list_sum([{left}[axis]::double * {right}[axis]::double for axis in range(1, 33)])"


INVALID_SEARCH_CALLS = f"select call_id, fault from {_REQUESTS} where fault is not null"

KEYWORD_HITS = f"""
with chunks as (
    select *, {_tokenize("text")} as words, count(*) over indexed as size, avg(len(words)) over indexed as mean_length
    from search_chunks window indexed as (partition by index_name)
), postings as (
    select index_name, term, chunk_id, source_type, source_year, size, len(words) / mean_length as relative_length,
        count(*) as tf, count(*) over (partition by index_name, term) as df
    from chunks, unnest(words) as each(term)
    group by index_name, term, chunk_id, source_type, source_year, size, relative_length
), scored as (
    select call_id, k, chunk_id,
        sum(ln(1 + (size - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) as score
    from (select *, unnest(list_distinct({_tokenize("argument")})) as term from {_REQUESTS})
    join postings using (index_name, term)
    where {_MATCHES_FILTERS} group by all
)
select call_id, {_RANK}, chunk_id, score from scored qualify rank <= k
"""

VECTOR_HITS = f"""
with scored as (
    select call_id, k, chunk_id, {_dot("query_vector", "content_vector")} / sqrt(asked * offered) as score
    from (select *, {_dot("query_vector", "query_vector")} as asked from {_REQUESTS} where {_is_valid_vector("query_vector")})
    join (select *, {_dot("content_vector", "content_vector")} as offered from search_chunks
        where {_is_valid_vector("content_vector")})
    using (index_name)
    where {_MATCHES_FILTERS}
)
select call_id, {_RANK}, chunk_id, score from scored qualify rank <= k
"""

HYBRID_HITS = f"""
with by_words as ({KEYWORD_HITS}), by_vector as ({VECTOR_HITS}), fused as (
    select call_id, chunk_id, by_words.rank as keyword_rank, by_vector.rank as vector_rank,
        coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) as score
    from by_words full join by_vector using (call_id, chunk_id)
)
select call_id, {_RANK}, chunk_id, score, keyword_rank, vector_rank, source_type, chunk_title,
    left(coalesce(text, ''), 500) as preview
from fused join {_REQUESTS} using (call_id) join search_chunks using (chunk_id) qualify rank <= k
"""

RETRIEVAL_CONTEXTS = f"""
with blocks as (
    select call_id, rank, concat('[', rank, '] ', concat_ws(' | ',
        'source=' || nullif(source_type, ''), 'year=' || source_year, printf('score=%.6f', score),
        'document=' || nullif(document_title, ''), 'chunk=' || nullif(chunk_title, ''),
        'citation=' || nullif(citation, ''),
        'path=' || nullif(semantic_path, ''), 'code=' || nullif(code, '')), {LF}, text) as block
    from (select call_id, rank, chunk_id, score from ({HYBRID_HITS})) join search_chunks using (chunk_id)
)
select call_id, if(fault is null, 'ok', 'invalid') as status, count(rank)::int as hit_count,
    if(fault is null, coalesce(string_agg({trim("block")}, {LF} || {LF} order by rank), ''), null) as context
from {_REQUESTS} left join blocks using (call_id) group by call_id, fault
"""
