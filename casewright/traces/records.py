"""Flattened views for browsing traces: summaries, assessments and conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_variant_get,
)

from casewright.functions.arrays import size_or_zero
from casewright.functions.json_values import (
    parse_json_list,
    list_at,
    string_at,
    text_at,
)
from casewright.functions.text import or_empty, truncate_text
from casewright.sources.logs import deduplicate_traces

REPLY_PREVIEW_CHARS = 160
RATIONALE_PREVIEW_CHARS = 200


def summarize_traces(traces: DataFrame) -> DataFrame:
    """Return one row per trace with its root span name, span and assessment counts, and a reply preview."""
    root_spans = F.filter("spans", lambda span: or_empty(span["parent_span_id"]) == "")
    summary = traces.select(
        "trace_id",
        "run_id",
        "state",
        "execution_duration_ms",
        coalesce(get(root_spans, 0), get("spans", 0))["name"].alias("root_span_name"),
        size_or_zero("spans").alias("span_count"),
        size_or_zero("assessments").alias("assessment_count"),
        truncate_text("reply", REPLY_PREVIEW_CHARS).alias("response_preview"),
    )
    return deduplicate_traces(summary)


def assessments(traces: DataFrame) -> DataFrame:
    """Return one row per trace assessment, including invalid ones, with the rationale truncated."""
    exploded = deduplicate_traces(traces.filter("size(assessments) > 0")).select(
        "trace_id", "run_id", posexplode("assessments").alias("index", "assessment")
    )
    flattened = exploded.select(
        "trace_id", (col("index") + 1).alias("position"), "run_id", "assessment.*"
    )
    return flattened.withColumn(
        "rationale", truncate_text("rationale", RATIONALE_PREVIEW_CHARS)
    )


def _normalize_message(message: Column) -> Column:
    type_candidates = array(
        text_at(message, "$.type"), text_at(message, "$.role"), lit("message")
    )
    parts = try_variant_get(message, "$.content", "array<variant>")
    texts = transform(
        parts, lambda part: coalesce(text_at(part, "$.text"), string_at(part, "$"))
    )
    content = coalesce(
        array_join(array_remove(texts, ""), "\n"),
        text_at(message, "$.content"),
        lit(""),
    )
    return struct(
        F.filter(type_candidates, lambda candidate: candidate != "")[0].alias(
            "message_type"
        ),
        text_at(message, "$.name").alias("name"),
        content.alias("content"),
        size(list_at(message, "$.tool_calls")).alias("tool_call_count"),
    )


def messages(traces: DataFrame) -> DataFrame:
    """Return one row per conversation message, with plain-text content and tool call counts per message and trace."""
    parsed = traces.dropna(subset="messages_json").select(
        "trace_id",
        transform(parse_json_list("messages_json"), _normalize_message).alias(
            "messages"
        ),
    )
    return (
        deduplicate_traces(parsed)
        .select("trace_id", posexplode("messages").alias("index", "message"))
        .select("trace_id", (col("index") + 1).alias("position"), "message.*")
        .withColumn(
            "trace_tool_calls",
            F.sum("tool_call_count").over(Window.partitionBy("trace_id")),
        )
    )
