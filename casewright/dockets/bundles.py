"""Build one case summary per docket from as many documents as fit within a model's input budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    count,
    format_string,
    left,
    length,
    lit,
    size,
    struct,
    substring,
    when,
)

from casewright.dockets.files import (
    document_id,
    file_name,
    filter_docket_exports,
    with_export_contents,
)
from casewright.functions.arrays import empty_array, collect_ordered
from casewright.functions.text import empty_as_null, trim_whitespace
from casewright.operators.keyed import top_n_per_key
from casewright.operators.numbering import with_row_number
from casewright.plans.lineage import checkpoint_frame

MAX_SUMMARY_CHARS = 20_000

_BLOCK_TEMPLATE = "Document %s: %s\nSource PDF: %s\nFull text:\n%s"
_MIN_BLOCK_CHARS = len((_BLOCK_TEMPLATE % ("", "", "", "")).strip())
_SEPARATOR = "\n\n"


def unreadable_exports(files: DataFrame, dockets: Sequence[str] = ()) -> DataFrame:
    """Return the exports excluded from bundles because their content is not a JSON object."""
    documents = with_export_contents(filter_docket_exports(files, dockets))
    return documents.filter("not readable").select("docket_id", "file_path").distinct()


def _truncate_block(block: Column, max_chars: Column) -> Column:
    return trim_whitespace(left(block, max_chars.cast("int")))


def _prune_blocks(blocks: DataFrame, budget: int) -> DataFrame:
    """Drop text that cannot fit in the summary, so the aggregation collects little more than ``budget`` characters.

    ``room`` is the budget remaining after all preceding blocks at full length. Blocks after the first truncated one
    can use only the characters freed by trimming its trailing whitespace.
    """
    docket_window = Window.partitionBy("docket_id")
    block, remaining = col("block"), col("room")
    block_chars = length(block) + len(_SEPARATOR)
    remaining_after = when(
        remaining > 0,
        remaining - length(_truncate_block(block, remaining)) - len(_SEPARATOR),
    )
    return (
        blocks.withColumn(
            "room",
            budget
            - F.sum(block_chars).over(docket_window.orderBy("position"))
            + block_chars,
        )
        .withColumn(
            "room",
            when(remaining > 0, remaining).otherwise(
                F.min(remaining_after).over(docket_window)
            ),
        )
        .filter(remaining > 0)
        .withColumn("block", left(block, remaining.cast("int")))
    )


def _get_readable_documents(
    files: DataFrame, dockets: Sequence[str], max_chars: int | None
) -> DataFrame:
    """Return readable documents, deduplicated by path, with the ``name``, ``source`` and ``text`` for each block."""
    readable_df = with_export_contents(filter_docket_exports(files, dockets)).filter(
        "readable"
    )
    return readable_df.select(
        "docket_id",
        "file_path",
        coalesce(empty_as_null("source_file_name"), file_name()).alias("name"),
        coalesce(empty_as_null("source_pdf_path"), lit("unknown")).alias("source"),
        (
            col("text")
            if max_chars is None
            else substring("text", 1, max_chars).alias("text")
        ),
    ).dropDuplicates(["file_path"])


def select_bundle_documents(
    files: DataFrame, dockets: Sequence[str] = (), max_documents: int | None = None
) -> DataFrame:
    """Return one row per source document of each bundle, with its ``position`` in the summary.

    The role cannot be reliably inferred from the file name, so ``document_role`` defaults to unknown.
    """
    documents = with_export_contents(filter_docket_exports(files, dockets)).filter(
        "readable"
    )
    metadata_df = documents.withColumns(
        {"document_id": document_id(), "text_chars": length("text")}
    ).select(
        "docket_id",
        "file_path",
        "document_id",
        "source_file_name",
        "source_pdf_path",
        "page_count",
        "text_chars",
    )
    numbered_df = with_row_number(
        metadata_df.distinct(), ["docket_id"], ["file_path"]
    ).withColumn("document_role", lit("unknown"))
    return (
        numbered_df
        if max_documents is None
        else numbered_df.filter(col("position") <= max_documents)
    )


def _fit_blocks_to_budget(blocks: Column, budget: int) -> Column:
    """Take blocks in order until the character budget is exhausted; the last ones may be truncated."""

    def append_block(acc: Column, block: Column) -> Column:
        truncated = _truncate_block(block, acc["room"])
        remaining = acc["room"] - length(truncated) - len(_SEPARATOR)
        next_acc = struct(
            remaining.alias("room"),
            array_append(acc["blocks"], truncated).alias("blocks"),
        )
        return when(acc["room"] > 0, next_acc).otherwise(acc)

    initial_acc = struct(lit(budget).alias("room"), empty_array().alias("blocks"))
    return aggregate(blocks, initial_acc, append_block)["blocks"]


def build_docket_bundles(
    files: DataFrame,
    budget: int = MAX_SUMMARY_CHARS,
    *,
    dockets: Sequence[str] = (),
    max_documents: int | None = None,
    max_document_chars: int | None = None,
) -> DataFrame:
    """Concatenate each docket's readable documents into a ``case_summary`` of at most ``budget`` characters.

    Documents are ordered by path. All are counted, but only as many as would fit if all were empty are collected.
    This limits skew: a docket with millions of files costs a single task little more than a small one.
    """
    if any(
        limit is not None and limit < 1
        for limit in (budget, max_documents, max_document_chars)
    ):
        raise ValueError("The budget and the caps must be at least 1.")
    documents = checkpoint_frame(
        _get_readable_documents(files, dockets, max_document_chars)
    )
    max_blocks = budget // _MIN_BLOCK_CHARS + 1
    top_documents = top_n_per_key(
        documents,
        ["docket_id"],
        ["file_path"],
        min(max_blocks, max_documents or max_blocks),
        "position",
    )
    blocks = top_documents.withColumn(
        "block",
        trim_whitespace(
            format_string(_BLOCK_TEMPLATE, "position", "name", "source", "text")
        ),
    )
    return (
        _prune_blocks(blocks, budget)
        .groupBy("docket_id")
        .agg(
            _fit_blocks_to_budget(collect_ordered("block", "position"), budget).alias(
                "taken"
            )
        )
        .join(
            documents.groupBy("docket_id").agg(count("*").alias("document_count")),
            "docket_id",
        )
        .select(
            "docket_id",
            "document_count",
            size("taken").alias("included_count"),
            array_join("taken", _SEPARATOR).alias("case_summary"),
        )
    )
