"""Independent reference implementations of the docket queries in DuckDB SQL."""

from casewright.functions.duckdb_sql import LF, integer_at, try_parse_json, trim

DOCKET_FILE_LISTING = r"""
select file_path, split_part(file_path, '/', 3) as docket_id, string_split(file_path, '/')[-1][:-15] as document_id,
    row_number() over (partition by docket_id order by file_path) as position,
    count(*) over (partition by docket_id) as docket_file_count
from (select distinct file_path from source_files)
where regexp_full_match(file_path, 'cases/text/[0-9]+/([^/]+/)?[^/]*\.docintel\.json')
"""

EXPORT_MANIFEST = rf"""
with files as (select distinct file_path, content from source_files), filings as (
    select file_path as source_pdf_path, nullif(regexp_extract(file_path, '^cases/pdf/([0-9]+)/', 1), '') as docket_id,
        'cases/text/' || file_path[11:-5] || '.docintel.json' as output_json_path, content
    from files where file_path like 'cases/pdf/%.pdf'
), judged as (
    select filings.*, {try_parse_json("files.content")} as export,
        case when docket_id is null then 'failed' when files.file_path is not null then 'skipped_existing'
             when filings.content is null then 'failed' else 'exported' end as status,
        [{trim("line")} for line in string_split_regex(filings.content, '[\r\n\f]')] as lines
    from filings left join files on files.file_path = output_json_path
)
select source_pdf_path, docket_id, output_json_path, status,
    case when docket_id is null then 'bad_docket' when status = 'failed' then 'unreadable' end as error_type,
    case status when 'exported' then len(string_split(content, chr(12)))::int
                when 'skipped_existing' then {integer_at("export", "$.page_count")} end as page_count,
    case status when 'exported'
        then coalesce(length(array_to_string([line for line in lines if line <> ''], {LF})), 0)::int
                when 'skipped_existing' then {integer_at("export", "$.content_length")} end as content_length
from judged
"""
