"""Queries that run the baselines on a folder of tables with stub models. Use ``jobs`` to run them with any model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.baselines import review, sentencing, trained
from casewright.dockets.bundles import build_docket_bundles
from casewright.evaluation.sentencing_cases import load_all_cases, load_review_cases
from casewright.operators.frames import union_by_name
from casewright.plans.concurrency import run_concurrently
from casewright.review import generation
from casewright.review.screening import screen_artifacts
from casewright.sources.logs import get_distinct_calls
from casewright.sources.tables import Tables

RUN_ID = "stand-in"
_TRACE_COLUMNS = (
    "experiment",
    "edition",
    "state",
    "status",
    "error",
    "steps",
    "tool_call_count",
)


def note_code_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each admission's codes with rules learned from training notes. Scored by ``jobs.train_code_model``."""
    tables = Tables(spark, data_dir)
    cases_df = trained.build_note_cases(tables["discharge_notes"], tables["diagnoses"])
    return trained.predict_codes(cases_df).select("hadm_id", "split", "predicted_codes")


def offense_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each docket's level with a regression fitted on training facts. Scored by ``jobs.train_level_model``."""
    return trained.predict_levels(
        trained.build_level_cases(Tables(spark, data_dir)["review_dataset"])
    )
