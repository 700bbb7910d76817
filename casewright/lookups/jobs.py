"""Batch job that answers logged lookup calls."""

from __future__ import annotations

from collections.abc import Sequence

from casewright.lookups.tools import TOOLS, answer
from casewright.manuals.catalogues import Catalogues
from casewright.sources.logs import get_distinct_calls
from casewright.sources.reports import RunReport, Summary
from casewright.sources.tables import Tables


def answer_lookups(
    tables: Tables, output: str, *, tools: Sequence[str] = tuple(TOOLS)
) -> Summary:
    """Answer each tool's logged calls and write the results as Parquet, reusing saved catalogues where available."""
    if unknown := sorted(set(tools) - set(TOOLS)):
        raise ValueError(
            f"Unknown tools: {', '.join(unknown)}. Known are: {', '.join(TOOLS)}."
        )
    report = RunReport(tables, output, "answer-lookups")
    catalogues = Catalogues(tables["source_files"], reuse=True, saved=tables)
    calls = tables["service_calls"]
    row_counts = {
        tool: report.add_rows(
            tool, answer(tool, get_distinct_calls(calls, tool), catalogues), "parquet"
        )
        for tool in tools
    }
    return report.finish(answer_rows=row_counts)
