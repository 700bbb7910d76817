"""Job run reports: a summary and the rows that need review."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from casewright.sources import storage
from casewright.sources.files import CSV_WRITE_DIALECT
from casewright.sources.tables import Tables

Summary = dict[str, Any]


def count_by_value(df: DataFrame, column: str, values: Sequence[str]) -> dict[str, int]:
    """Count the rows where ``column`` equals each of ``values``, in a single pass."""
    return (
        df.agg(*(count_if(col(column) == value).alias(value) for value in values))
        .first()
        .asDict()
    )


class RunReport:
    """Writes a run's report to a unique directory under ``output``, so runs never overwrite each other's reports."""

    def __init__(self, tables: Tables, output: str, job: str):
        self._tables = tables
        self._job = job
        self.run_id = f"{job}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
        self.folder = f"{output}/{self.run_id}"

    def add_rows(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "json",
        mode: str = "errorifexists",
    ) -> int:
        """Write a DataFrame to the subdirectory ``name`` as JSON Lines, CSV or Parquet, and return the row count."""
        observation = Observation()
        options = {"csv": CSV_WRITE_DIALECT, "json": {"ignoreNullFields": False}}.get(
            file_format, {}
        )
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.save(f"{self.folder}/{name}", file_format, mode, **options)
        return observation.get["rows"]

    def add_json(self, name: str, content: Any) -> None:
        """Serialize a small value to ``<name>.json``."""
        text = json.dumps(content, indent=2, ensure_ascii=False, default=str)
        storage.create_text_file(
            self._tables.spark, f"{self.folder}/{name}.json", text + "\n"
        )

    def finish(self, **facts: Any) -> Summary:
        """Write ``summary.json`` with the facts and the inputs that were read, and return its content.

        Where an input had to be converted, its distinct values that fit no declared type are listed and counted too.
        """
        summary = {
            "job": self._job,
            "report": self.folder,
            "inputs": dict(self._tables.origins),
            **facts,
        }
        if invalid := self._tables.misfits():
            summary["misfit_values"] = {
                name: self.add_rows(f"misfits_{name}", df)
                for name, df in invalid.items()
            }
        self.add_json("summary", summary)
        return summary
