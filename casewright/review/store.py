"""Key columns, upserts and schema migration for the three review tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, desc, lit

from casewright.functions.text import has_text
from casewright.operators.keyed import first_per_key
from casewright.operators.merge import replace_rows
from casewright.sources.layouts import TABLE_SCHEMAS
from casewright.sources.tables import Tables

ARTIFACTS, DECISIONS, DATASET = REVIEW_TABLES = (
    "review_artifacts",
    "review_decisions",
    "review_dataset",
)
CURRENT_VERSION = 4
# Rows are keyed by docket and ``version``, which is ``review_version``, or 0 for rows that predate that column.
KEY_COLUMNS = ["docket_id", "version"]
# Decision columns filled in by the reviewer.
DRAFT_COLUMNS = ("review_decision", "review_notes", "verification_json")


def version() -> Column:
    """Return the row's review version, defaulting to 0 when null."""
    return coalesce("review_version", lit(0))


def with_key_columns(df: DataFrame) -> DataFrame:
    """Add the ``version`` column so that all ``KEY_COLUMNS`` are present."""
    return df.withColumn("version", version())


def deduplicate_decisions(decisions: DataFrame) -> DataFrame:
    """Deduplicate decisions on ``KEY_COLUMNS``, preferring an explicit version 0 over a null version."""
    return first_per_key(
        with_key_columns(decisions), KEY_COLUMNS, [desc("review_version")]
    )


def validate_version(review_version: int) -> int:
    """Return the review version, raising ``ValueError`` if it is negative."""
    if review_version < 0:
        raise ValueError(f"A review version cannot be negative: {review_version}.")
    return review_version


def upsert_rows(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all existing rows with the same docket and version."""
    return replace_rows(
        with_key_columns(target), with_key_columns(updates), KEY_COLUMNS
    ).select(*target.columns)


def migrate_table(
    tables: Tables, name: str, new_rows: DataFrame | None = None
) -> list[str]:
    """Migrate a review table to its declared schema in the store and return the names of the added columns.

    A missing table is created empty, undeclared columns are preserved, and an up-to-date table is not rewritten.
    ``new_rows`` are then appended, matching column names case-insensitively and filling missing columns with null.
    """
    existing_columns = (
        {column.lower() for column in tables.as_found(name).columns}
        if name in tables
        else set()
    )
    added_columns = [
        column
        for column in TABLE_SCHEMAS[name].schema.names
        if column not in existing_columns
    ]
    if added_columns or not tables.stored(name).versions():
        tables.stored(name).commit(tables.or_empty(name))
    if new_rows is not None:
        target = tables[name]
        tables.stored(name).commit(target.union(new_rows.to(target.schema)))
    return added_columns


def summarize_table(table: DataFrame, name: str) -> DataFrame:
    """Return a review table's row, docket and decision counts per version, along with its column count."""
    has_decision = (
        has_text("review_decision")
        if "review_decision" in table.columns
        else lit(False)
    )
    return table.groupBy(
        lit(name).alias("table_name"), version().alias("review_version")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("docket_id").alias("docket_count"),
        count_if(has_decision).alias("decided_count"),
        lit(len(table.columns)).alias("column_count"),
    )
