"""Deduplication of the service call and agent trace logs, which have at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def get_distinct_calls(service_calls: DataFrame, *tools: str) -> DataFrame:
    """Return the logged calls for the given tools, deduplicated by ``call_id``."""
    return service_calls.filter(col("tool").isin(*tools)).dropDuplicates(["call_id"])


def deduplicate_traces(traces: DataFrame) -> DataFrame:
    """Deduplicate by ``trace_id``. Drop or shrink large columns first, since all remaining columns are shuffled."""
    return traces.dropDuplicates(["trace_id"])
