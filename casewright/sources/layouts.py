"""Table schema definitions and helpers for conforming DataFrames to them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from casewright.functions.json_values import (
    parse_json_list,
    parse_json_or_delimited_list,
)
from casewright.functions.text import empty_as_null, has_text


class SourceError(ValueError):
    """Raised when an input is missing or lacks required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Validate that the columns exist (case-insensitive) and return ``df``. The error lists all missing columns."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in available]
    if missing:
        raise SourceError(
            f"{source} lacks required columns: {', '.join(missing)}. It has: {', '.join(df.columns)}."
        )
    return df


@dataclass(frozen=True)
class TableSchema:
    """A table's DDL schema and the columns required in every source."""

    ddl: str
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The DDL parsed as a Spark schema."""
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame, source: str) -> DataFrame:
        """Rename, cast and reorder columns to match the schema, keeping any extra columns at the end.

        Names are case-insensitive. Missing optional columns and failed casts (see ``misfits``) become typed nulls.
        """
        target_schema = self.schema
        if df.schema.simpleString() == target_schema.simpleString():
            return df
        require_columns(df, self.required, source)
        source_fields = {field.name.lower(): field for field in df.schema}
        columns = [
            _fitted(source_fields.pop(field.name, None), field.dataType).alias(
                field.name
            )
            for field in target_schema
        ]
        return df.select(*columns, *map(_field_to_column, source_fields.values()))

    def misfits(self, df: DataFrame) -> DataFrame | None:
        """Count failed ``conform`` casts by ``column`` and ``value``. Return None if no column needs casting."""
        target_types = {field.name: field.dataType for field in self.schema}
        cast_failures = []
        for field in df.schema:
            target_type = target_types.get(field.name.lower(), field.dataType)
            value = _field_to_column(field).cast("string")
            if target_type.simpleString() != field.dataType.simpleString():
                failure = struct(lit(field.name).alias("column"), value.alias("value"))
                cast_failures.append(
                    when(
                        has_text(value) & _fitted(field, target_type).isNull(), failure
                    )
                )
        if not cast_failures:
            return None
        return (
            df.select(inline(array_compact(array(*cast_failures))))
            .groupBy("column", "value")
            .count()
        )


def _field_to_column(field: StructField) -> Column:
    return col(f"`{field.name.replace('`', '``')}`")


def _fitted(field: StructField | None, target_type: DataType) -> Column:
    """Cast a field to the target type. Integer strings may end in ".0"; array strings may be JSON or delimited."""
    if field is None:
        return lit(None).cast(target_type)
    value = _field_to_column(field)
    if isinstance(field.dataType, StringType) and isinstance(target_type, IntegralType):
        value = regexp_replace(value, r"(?<=[0-9])\.0*\s*\z", "")
    elif isinstance(field.dataType, StringType) and isinstance(target_type, ArrayType):
        is_nested = isinstance(target_type.elementType, StructType)
        value = (
            parse_json_list(value, target_type.elementType.simpleString())
            if is_nested
            else parse_json_or_delimited_list(empty_as_null(value))
        )
    return value.try_cast(target_type)


TABLE_SCHEMAS = {
    "patients": TableSchema(
        "subject_id bigint, gender string, anchor_age int, anchor_year int, anchor_year_group string",
        ("subject_id", "anchor_year", "anchor_year_group"),
    ),
    "admissions": TableSchema(
        "hadm_id bigint, subject_id bigint, admittime string, dischtime string",
        ("hadm_id", "subject_id", "dischtime"),
    ),
    "diagnoses": TableSchema(
        "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version int",
        ("hadm_id", "seq_num", "icd_code", "icd_version"),
    ),
    "discharge_notes": TableSchema(
        "note_id string, subject_id bigint, hadm_id bigint, note_seq int, charttime string, storetime string,"
        " text string",
        ("note_id", "hadm_id", "note_seq", "text"),
    ),
    "coding_cases": TableSchema(
        "hadm_id bigint, subject_id bigint, note_id string, input_text string, output_icd_codes array<string>",
        ("hadm_id", "subject_id", "note_id", "input_text", "output_icd_codes"),
    ),
    "source_files": TableSchema(
        "file_path string, modified_at timestamp, size_bytes bigint, content string",
        ("file_path", "content"),
    ),
    "search_chunks": TableSchema(
        "chunk_id string, index_name string, source_type string, source_year int, document_title string,"
        " chunk_title string, semantic_path string, code string, citation string, source_path string, text string,"
        " content_vector array<float>",
        ("chunk_id", "index_name", "source_type", "source_path", "text"),
    ),
    "service_calls": TableSchema(
        "call_id bigint, called_at timestamp, tool string, argument string, edition string, start_index int,"
        " max_rows int, index_name string, source_type string, source_year int, query_vector array<float>,"
        " docket_id string, review_version int, reviewer_name string, claim_token string, review_decision string",
        ("call_id", "tool"),
    ),
    "browse_calls": TableSchema(
        "call_id bigint, called_at timestamp, tool string, edition string",
        ("call_id", "tool", "edition"),
    ),
    "review_submissions": TableSchema(
        "call_id bigint, called_at timestamp, docket_id string, review_version int, reviewer_name string,"
        " review_decision string, review_notes string, verification_json string",
        ("call_id", "called_at", "docket_id", "reviewer_name", "review_decision"),
    ),
    "review_artifacts": TableSchema(
        "docket_id string, generated_at_utc string, updated_at_utc string, guideline_year int,"
        " docket_support_status string, queue_label string, final_total_offense_level int,"
        " selected_document_count int, offense_level_step_count int, case_facts_count int, review_version int,"
        " source_run_id string, artifact_json string",
        ("docket_id", "artifact_json"),
    ),
    "review_decisions": TableSchema(
        "docket_id string, reviewer_name string, claim_status string, claim_token string, claimed_at_utc string,"
        " updated_at_utc string, review_version int, review_decision string, review_notes string,"
        " verification_json string",
        ("docket_id", "claim_status", "review_decision"),
    ),
    "review_dataset": TableSchema(
        "docket_id string, generated_at_utc string, updated_at_utc string, guideline_year int,"
        " docket_support_status string, queue_label string, approved boolean, review_decision string,"
        " reviewed_at_utc string, approved_by string, input_case_facts_json string, input_case_facts_text string,"
        " input_case_fact_count int, ground_truth_offense_level int, review_version int, source_run_id string",
        ("docket_id", "input_case_facts_text", "ground_truth_offense_level"),
    ),
    "docket_lookups": TableSchema(
        "docket_id string, origin string, case_year int, government_sm_doc_id bigint,"
        " acceptance_of_responsibility boolean, lookup_status string, case_facts_summary string,"
        " offense_level_total string, charges_or_offense_json string",
        ("docket_id", "origin", "case_year"),
    ),
    "agent_traces": TableSchema(
        "trace_id string, run_id string, experiment string, prompt_variant string, hadm_id bigint, docket_id string,"
        " attempt int, request_time timestamp, execution_duration_ms bigint, state string, error string,"
        " reply string, messages_json string,"
        " spans array<struct<span_id: string, parent_span_id: string, name: string, status: string,"
        " start_time_unix_nano: bigint, end_time_unix_nano: bigint, span_type: string, inputs: string,"
        " outputs: string, token_usage: string, metadata: string>>,"
        " assessments array<struct<assessment_id: string, name: string, value: string, source_type: string,"
        " source_id: string, span_id: string, rationale: string, valid: boolean, error: string>>",
        ("trace_id", "experiment", "attempt", "request_time", "state", "reply"),
    ),
}
