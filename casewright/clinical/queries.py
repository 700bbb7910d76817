"""Cohort and case queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from casewright.sources.logs import get_distinct_calls
from casewright.sources.tables import Tables
