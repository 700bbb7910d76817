"""Sessionize reviewer activity from a stream of service calls.

Spark's built-in session windows emit a session only after the watermark closes it, and drop calls that arrive later.
Here, open sessions are visible and a late call can still merge two sessions: each batch appends its calls to a log
and recomputes its reviewers' sessions, starting from the earliest one affected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    lag,
    unix_micros,
    when,
)

from casewright.functions.text import trim_to_null
from casewright.operators.frames import union_by_name
from casewright.operators.keyed import lookup_join
from casewright.plans.lineage import checkpoint_frame
from casewright.review.leases import LEASE_MINUTES, LEASE_TOOLS
from casewright.sources.tables import Tables
from casewright.sources.versioned import KeyedTable
from casewright.streaming.call_log import CallLog, earliest_calls
from casewright.streaming.runner import Pace, run, table_stream

_REVIEWER_KEY = ["reviewer_name"]
_SESSION_KEY = ["reviewer_name", "session_start"]
_LOG_SCHEMA = "call_id bigint, called_at timestamp, tool string, reviewer_name string, docket_id string"
_SESSION_SCHEMA = (
    "reviewer_name string, session_start timestamp, session_end timestamp, call_count bigint, submit_count bigint,"
    " docket_count bigint"
)


def sessionize_calls(calls: DataFrame, idle_minutes: int = LEASE_MINUTES) -> DataFrame:
    """Group deduplicated calls into sessions, with at most ``idle_minutes`` between consecutive calls.

    Calls in the same time slot of that length always share a session, so only the slots need sorting: a few dozen
    per reviewer per day, regardless of skew in call volume.
    """
    max_gap_micros = idle_minutes * 60_000_000
    slotted_calls = calls.withColumn(
        "slot", floor(unix_micros("called_at") / max_gap_micros)
    )
    slot_window = Window.partitionBy("reviewer_name").orderBy("slot")
    is_same_session = (
        unix_micros("first") - unix_micros(lag("last").over(slot_window))
        <= max_gap_micros
    )
    session_starts = (
        slotted_calls.groupBy("reviewer_name", "slot")
        .agg(F.min("called_at").alias("first"), F.max("called_at").alias("last"))
        .withColumn("opens", when(is_same_session, None).otherwise(col("first")))
        .select(
            "reviewer_name",
            "slot",
            F.max("opens").over(slot_window).alias("session_start"),
        )
    )
    return (
        lookup_join(slotted_calls, session_starts, ["reviewer_name", "slot"], "inner")
        .groupBy(*_SESSION_KEY)
        .agg(
            F.max("called_at").alias("session_end"),
            count("*").alias("call_count"),
            expr("count_if(tool = 'submit') as submit_count"),
            count_distinct("docket_id").alias("docket_count"),
        )
    )


def reviewer_sessions(
    tables: Tables, pace: Pace = Pace(), idle_minutes: int = LEASE_MINUTES
) -> DataFrame:
    """Maintain the ``reviewer_sessions`` table: one row per session, including open sessions."""
    path = tables.stored("reviewer_sessions").path
    table = KeyedTable(tables.spark, path, _SESSION_SCHEMA, _SESSION_KEY)
    call_log = CallLog(
        tables.spark, tables.stored("reviewer_calls").path, _LOG_SCHEMA, _REVIEWER_KEY
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        calls = checkpoint_frame(batch_df.dropDuplicates(["call_id"]))
        sessions = lookup_join(
            table.read(near=calls),
            earliest_calls(calls, _REVIEWER_KEY),
            _REVIEWER_KEY,
            "inner",
        )
        affected = checkpoint_frame(
            sessions.filter(f"session_end + interval {idle_minutes:d} minutes >= since")
        )
        start_times = union_by_name(
            [calls, affected.selectExpr("reviewer_name", "session_start as called_at")]
        )
        logged_calls = call_log.read(
            earliest_calls(start_times, _REVIEWER_KEY), batch_id
        )
        combined_calls = union_by_name([calls, logged_calls]).dropDuplicates(
            ["call_id"]
        )
        call_log.append(calls, batch_id)
        table.apply(
            batch_id,
            sessionize_calls(combined_calls, idle_minutes),
            removed_keys=affected,
        )

    activity = (
        table_stream(tables, "service_calls", pace)
        .filter(col("tool").isin("claim_next", *LEASE_TOOLS))
        .withColumns(
            {name: trim_to_null(name) for name in ("reviewer_name", "docket_id")}
        )
        .select("call_id", "called_at", "tool", "reviewer_name", "docket_id")
        .dropna(subset="reviewer_name")
    )
    run(activity.writeStream.foreachBatch(apply_batch), path, pace)
    return table.read()
