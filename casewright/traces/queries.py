"""Queries over the recorded traces in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.sources.tables import Tables
from casewright.traces import records, replies, runs


def _load_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["agent_traces"]


def reply_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the diagnosis codes, offense level and evidence from each model reply."""
    return replies.parse_replies(_load_traces(spark, data_dir))


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per trace."""
    return records.summarize_traces(_load_traces(spark, data_dir))


def trace_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assessments attached to traces."""
    return records.assessments(_load_traces(spark, data_dir))


def agent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages from the recorded conversations."""
    return records.messages(_load_traces(spark, data_dir))


def retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome for each review stage and docket after at most two retries."""
    return runs.compute_retry_outcomes(_load_traces(spark, data_dir))


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress, throughput and ETA of each generation run."""
    return runs.compute_run_progress(_load_traces(spark, data_dir))
