"""Job entry point for running a stream."""

from __future__ import annotations

from casewright.sources.reports import RunReport, Summary
from casewright.sources.tables import Tables
from casewright.streaming.documents import ingested_documents
from casewright.streaming.leases import review_leases
from casewright.streaming.runner import Pace
from casewright.streaming.sessions import reviewer_sessions
from casewright.streaming.traces import live_artifacts, live_scores, run_throughput

STREAMS = {
    stream.__name__: stream
    for stream in (
        ingested_documents,
        live_artifacts,
        review_leases,
        run_throughput,
        reviewer_sessions,
        live_scores,
    )
}


def run_stream(
    tables: Tables,
    output: str,
    *,
    name: str,
    interval: str | None = None,
    max_files: int | None = None,
    max_lateness: str | None = None,
    snapshot: bool = False,
) -> Summary:
    """Update a streaming table in the store once, or continuously if given a trigger ``interval`` such as "1 minute".

    ``max_files`` limits micro-batch size. ``max_lateness``, such as "7 days", bounds the state; later rows are dropped.
    The table is stored as a changelog; ``snapshot`` also writes its current rows as plain Parquet.
    """
    if name not in STREAMS:
        raise ValueError(f"Unknown stream {name!r}. Known are: {', '.join(STREAMS)}.")
    table = STREAMS[name](
        tables, Pace(interval, max_files=max_files, max_lateness=max_lateness)
    )
    report = RunReport(tables, output, "run-stream")
    row_count = report.add_rows(name, table, "parquet") if snapshot else table.count()
    return report.finish(table=tables.stored(name).path, rows=row_count)
