"""Streaming ingestion of exported court documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewright.dockets.files import (
    EXPORT_ENDING,
    TEXT_ROOT,
    filter_docket_files,
    with_export_contents,
)
from casewright.sources.tables import Tables
from casewright.streaming.runner import Pace, once_each, run, table_stream


def ingested_documents(tables: Tables, pace: Pace = Pace()) -> DataFrame:
    """Append each export to the ``ingested_documents`` table, deduplicating by file path.

    The table is partitioned by ``status``, which separates rejected files (bad_docket or unreadable) from
    ingested ones. The streaming state holds only the file paths seen so far.
    """
    exports = filter_docket_files(
        table_stream(tables, "source_files", pace), TEXT_ROOT, EXPORT_ENDING
    )
    documents = with_export_contents(exports).selectExpr(
        "file_path",
        "docket_id",
        "modified_at",
        "case when docket_id is null then 'bad_docket' when readable then 'ingested' else 'unreadable' end as status",
        "if(docket_id is not null and readable, page_count, null) as page_count",
        "if(docket_id is not null and readable, text, null) as text",
    )
    path = tables.stored("ingested_documents").path
    deduplicated = once_each(documents, "file_path", "modified_at", pace)
    run(deduplicated.writeStream.partitionBy("status").option("path", path), path, pace)
    return (
        tables.spark.read.schema(documents.schema)
        .parquet(path)
        .select(*documents.columns)
    )
