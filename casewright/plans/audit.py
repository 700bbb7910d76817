"""Detect physical plan operators that do not scale to large data."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Regular expressions that match each hazard in the physical plan text.
HAZARD_PATTERNS = {
    "cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "all rows sorted in one task": r"Sort \[.*\n.*Exchange SinglePartition",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. ``explain`` only prints it, and capturing stdout is not thread-safe."""
    return df._jdf.queryExecution().executedPlan().toString()


def scale_hazards(df: DataFrame) -> list[str]:
    """Return the names of the ``HAZARD_PATTERNS`` found in the physical plan of ``df``."""
    plan = get_physical_plan(df)
    return [
        name for name, pattern in HAZARD_PATTERNS.items() if re.search(pattern, plan)
    ]
