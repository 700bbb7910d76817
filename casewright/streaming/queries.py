"""Queries that run each stream over a full data directory, starting from an empty store in the shared directory.

Use ``jobs.run_stream`` to run the streams with a persistent store that they can resume from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.plans.lineage import new_scratch_dir
from casewright.sources.tables import Tables
from casewright.streaming import documents, sessions, traces


def _create_scratch_resolver(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir, store=new_scratch_dir(spark, "stream"))


def stream_docket_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per exported court document, whether ingested or rejected."""
    return documents.ingested_documents(_create_scratch_resolver(spark, data_dir))


def stream_artifact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete artifact for each docket."""
    return traces.live_artifacts(_create_scratch_resolver(spark, data_dir)).select(
        "docket_id",
        "stage1_trace_id",
        "stage2_trace_id",
        "updated_at",
        "docket_support_status",
        "final_total_offense_level",
        "case_facts_count",
    )


def stream_run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput and failure counts per experiment over sliding windows."""
    return traces.run_throughput(_create_scratch_resolver(spark, data_dir))


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's activity sessions."""
    return sessions.reviewer_sessions(_create_scratch_resolver(spark, data_dir))


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running scores for each coding run."""
    return traces.live_scores(_create_scratch_resolver(spark, data_dir))
