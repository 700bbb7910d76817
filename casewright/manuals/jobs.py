"""Batch job that parses the manuals once and persists the catalogues for downstream lookups."""

from __future__ import annotations

from casewright.manuals.catalogues import CATALOGUE_BUILDERS, find_source_errors
from casewright.manuals.editions import editions
from casewright.sources.reports import RunReport, Summary
from casewright.sources.tables import Tables


def build_catalogues(tables: Tables, output: str) -> Summary:
    """Parse every edition into the stored catalogue tables and report unreadable files."""
    report = RunReport(tables, output, "build-catalogues")
    files = tables["source_files"]
    for name, (builder, dependencies) in CATALOGUE_BUILDERS.items():
        tables.stored(name).commit(
            builder(*(files if dep == "files" else tables[dep] for dep in dependencies))
        )
    return report.finish(
        editions=report.add_rows("editions", editions(files)),
        faults=report.add_rows("faults", find_source_errors(files)),
        rows={name: tables[name].count() for name in CATALOGUE_BUILDERS},
    )
