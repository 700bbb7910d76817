"""Independent reference implementation of edition discovery in DuckDB SQL."""

MANUAL_EDITIONS = """
with files as (
    select distinct regexp_extract(file_path, '^(manuals/[^/]+/[0-9]+)/.', 1) as edition, file_path,
        string_split(file_path, '/')[-1] as name
    from source_files where edition <> ''
), ranked as (
    select *, case when not starts_with(file_path, edition || '/statutes/') then null
                   when name = 'title18.html' then 1 when name glob '*usc18*.htm*' then 2
                   when name glob '*.html' then 3 when name glob '*.htm' then 4 end as preference
    from files
)
select edition, try_cast(split_part(edition, '/', 3) as int) as source_year, count(*) as file_count,
    first(file_path order by preference, file_path) filter (preference is not null) as statute_path,
    bool_or(file_path = edition || '/sentencing.docintel.json') as has_sentencing_export
from ranked group by edition
"""
