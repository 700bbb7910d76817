"""Parse the JSON answer in a model reply and extract its predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    regexp_extract,
    try_variant_get,
    when,
)

from casewright.functions.arrays import empty_array
from casewright.functions.codes import normalise_codes
from casewright.functions.json_values import (
    parse_json_object,
    list_at,
    string_at,
    text_at,
    type_at,
    parse_json_or_delimited_list,
)
from casewright.functions.text import extract_or_null, filter_non_blank, trim_to_null
from casewright.operators.frames import with_columns_evaluated_once
from casewright.sources.logs import deduplicate_traces

# The experiment whose answers have an integer ``offense_level`` and ``justifications``.
SENTENCING_TOOLS_EXPERIMENT = "sentencing_tools"


def _extract_json_text(reply_column: str) -> Column:
    """Extract the text from the first opening brace to the last closing brace, dropping code fences and prose."""
    return regexp_extract(reply_column, r"(?s)^[^{]*+(\{.*\})", 1)


def with_parsed_answer(traces: DataFrame) -> DataFrame:
    """Add the reply's JSON object as ``answer``, and ``reply_status``: parsed, unparsed, failed or budget_exhausted.

    Reaching the step limit counts as an empty answer for agentic baselines and as a failure for other experiments.
    """
    state = col("state")
    status = (
        when(
            (state == "STEP_LIMIT") & col("experiment").endswith("_agentic"),
            "budget_exhausted",
        )
        .when(state != "OK", "failed")
        .when(col("answer").isNotNull(), "parsed")
        .otherwise("unparsed")
    )
    answer = when(state == "OK", parse_json_object("braced"))
    with_json_text = with_columns_evaluated_once(
        traces, braced=_extract_json_text("reply")
    )
    return with_columns_evaluated_once(with_json_text, answer=answer).withColumn(
        "reply_status", status
    )


def prediction_status() -> Column:
    """Classify a row from ``with_parsed_answer`` as a prediction (ok) or an error."""
    return when(col("reply_status").isin("parsed", "budget_exhausted"), "ok").otherwise(
        "error"
    )


def predicted_codes() -> Column:
    """Extract and normalize the answer's diagnosis codes from an array, a JSON-encoded list or delimited text."""
    path = "$.predicted_icd_codes"
    codes = try_variant_get("answer", path, "array<string>")
    return normalise_codes(
        coalesce(
            codes,
            parse_json_or_delimited_list(string_at("answer", path)),
            empty_array(),
        )
    )


def predicted_level() -> Column:
    """Extract the offense level as a string: a normalized integer for ``SENTENCING_TOOLS_EXPERIMENT``, else as is."""
    path = "$.offense_level"
    level_text = when(
        type_at("answer", path).isin("BIGINT", "STRING"), text_at("answer", path)
    )
    normalized_level = (
        extract_or_null(level_text, r"^\s*([+-]?[0-9]+)\s*\z")
        .try_cast("decimal(38, 0)")
        .cast("string")
    )
    # Re-parse the JSON text because a variant would turn 12.0 into 12, and the two must not compare equal.
    raw_level = from_json("braced", "predicted_offense_level_total string")[
        "predicted_offense_level_total"
    ]
    is_tool_run = col("experiment") == SENTENCING_TOOLS_EXPERIMENT
    return when(is_tool_run, normalized_level).when(
        col("answer").isNotNull(), trim_to_null(raw_level)
    )


def evidence() -> Column:
    """Extract the answer's non-blank evidence entries."""
    justifications = list_at("answer", "$.justifications", "string")
    supporting = list_at("answer", "$.supporting_evidence", "string")
    return filter_non_blank(
        when(
            col("experiment") == SENTENCING_TOOLS_EXPERIMENT, justifications
        ).otherwise(supporting)
    )


def parse_replies(traces: DataFrame) -> DataFrame:
    """Parse each trace's reply into a status, diagnosis codes, offense level and evidence."""
    parsed = with_parsed_answer(traces).select(
        "trace_id",
        col("reply_status").alias("status"),
        predicted_codes().alias("predicted_codes"),
        predicted_level().alias("predicted_level"),
        evidence().alias("evidence"),
    )
    return deduplicate_traces(parsed)
