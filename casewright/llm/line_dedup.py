"""Deduplicate passages across a corpus using sliding windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from casewright.llm.documents import null_safe_key
from casewright.llm.salting import with_group_aggregates
from casewright.llm.spans import (
    SPANS_TYPE,
    covered_positions,
    coverage_mask,
    positions_to_spans,
    total_length,
)
from casewright.operators.frames import with_columns_evaluated_once
from casewright.operators.keyed import broadcast_if_small

WINDOW_LINES = 3


def _document_key() -> Column:
    """Build a key that identifies documents and sorts them by id (nulls last), then by text hash."""
    return null_safe_key("doc_id", xxhash64("text").alias("text_hash"))


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its line hashes and location. The text is dropped before any shuffle."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    hashed = transform(
        trimmed,
        lambda line, index: when(
            line != "", struct(index.alias("at"), xxhash64(line).alias("hash"))
        ),
    )
    lines = docs.select(
        _document_key().alias("document"), array_compact(hashed).alias("lines")
    )
    starts = F.slice("lines", 1, greatest(size("lines") - window_lines + 1, lit(0)))
    windows = transform(
        starts,
        lambda _, index: array(
            *(get("lines", index + offset) for offset in range(window_lines))
        ),
    )
    span = struct(
        col("window")[0].at.alias("start"),
        (col("window")[window_lines - 1].at + 1).alias("end"),
    )
    return lines.select("document", explode(windows).alias("window")).select(
        *(
            col("window")[offset].hash.alias(f"line_{offset}")
            for offset in range(window_lines)
        ),
        struct("document", span.alias("span")).alias("place"),
    )


def find_duplicate_spans(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return the merged line spans to remove (``removed``) for each ``document`` that repeats an earlier window."""
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    hash_cols = [f"line_{offset}" for offset in range(window_lines)]
    repeated = with_group_aggregates(
        _hash_line_windows(docs, window_lines),
        hash_cols,
        "place",
        min_size=2,
        first=F.min("place"),
    )
    duplicates = repeated.filter(~col("place").eqNullSafe(col("first"))).select(
        "place.*"
    )
    covered = duplicates.groupBy("document").agg(
        covered_positions(collect_list("span")).alias("covered")
    )
    return covered.select("document", positions_to_spans("covered").alias("removed"))


def _remove_duplicate_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each input ``row`` with its deduplicated text, original line count and ``removed`` spans."""
    spans = broadcast_if_small(find_duplicate_spans(docs, window_lines))
    df = docs.select(struct("*").alias("row"), _document_key().alias("document")).join(
        spans, "document", "left"
    )
    df = df.withColumn("removed", coalesce("removed", array().cast(SPANS_TYPE)))
    df = with_columns_evaluated_once(
        df, lines=split("row.text", "\n"), is_removed=coverage_mask("removed")
    )
    retained_lines = F.filter(
        "lines", lambda _, index: ~get("is_removed", index).eqNullSafe(True)
    )
    df = with_columns_evaluated_once(
        df, edited=col("row").withField("text", array_join(retained_lines, "\n"))
    )
    return df.selectExpr(
        "edited as row", "bigint(zeroifnull(array_size(lines))) as n_lines", "removed"
    )


def deduplicate_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Remove the lines covered by duplicate windows from each row's text.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming spaces, tabs and carriage
    returns. Its first occurrence is the one with the smallest ``doc_id`` (nulls last) and line number. Later
    occurrences, even in the same document, are removed along with any blank lines inside them.

    Returns one row per input row: ``doc_id``, the deduplicated ``text``, ``n_lines`` (before removal), ``n_removed``
    and ``removed`` (zero-based line spans). A null text stays null and has no lines, and a text shorter than a window
    is unchanged. Rows with the same id and text count as one document and get the same result; different texts with
    the same id are ordered by hash.
    """
    deduplicated = _remove_duplicate_spans(docs.select("doc_id", "text"), window_lines)
    return deduplicated.select(
        "row.*", "n_lines", total_length("removed").alias("n_removed"), "removed"
    )


def drop_duplicate_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate text as in ``deduplicate_lines``, keeping all input columns and dropping rows that become blank."""
    deduplicated = _remove_duplicate_spans(docs, window_lines)
    return deduplicated.filter(
        (size("removed") == 0) | col("row.text").rlike(r"[^ \t\r\n]")
    ).select("row.*")
