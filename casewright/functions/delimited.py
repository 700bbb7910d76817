"""Parse CSV and TSV text stored in a column, including multiline quoted fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from casewright.functions import ColumnOrName


def parse_delimited_records(text: ColumnOrName, delimiter: str) -> Column:
    """Parse file contents into records, each an array of fields. Empty lines are skipped and empty fields are null."""
    field_pattern = rf'(?:"(?:[^"]++|"")*+")?+[^{delimiter}\r\n]*+'
    records = array_remove(
        regexp_extract_all(
            text, lit(f"{field_pattern}(?:{delimiter}{field_pattern})*+"), 0
        ),
        "",
    )

    def unquote_field(raw: Column) -> Column:
        unescaped = replace(
            regexp_replace(raw, r'(?s)^"(.*)"', "$1"), lit('""'), lit('"')
        )
        return (
            when(raw.isin("", '""'), None)
            .when(raw.startswith('"'), unescaped)
            .otherwise(raw)
        )

    def parse_fields(record: Column) -> Column:
        raw_fields = regexp_extract_all(
            concat(lit(delimiter), record), lit(f"{delimiter}({field_pattern})"), 1
        )
        return transform(raw_fields, unquote_field)

    return transform(records, parse_fields)
