"""Final steps shared by all chunkers: splitting text to a size limit and assigning chunk ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, length, lit, posexplode, when

from casewright.functions.chunks import chunk_id, estimated_tokens, split_into_chunks
from casewright.functions.text import concat_text

PATH_SEPARATOR = " > "


def prepend_header(body: Column, headings: dict[str, Column]) -> Column:
    """Prepend a ``Name: heading`` line per non-null heading and a blank line, so the chunk is self-contained."""
    return concat_ws(
        "\n",
        *(concat_text(f"{name}: ", heading) for name, heading in headings.items()),
        lit(""),
        body,
    )


def with_chunk_metadata(
    chunks: DataFrame, source_type: str, *extra_key_columns: str
) -> DataFrame:
    """Add ``source_type``, ``chunk_id`` and ``estimated_tokens`` to rows with a source path, semantic path and text."""
    return chunks.withColumns(
        {
            "source_type": lit(source_type),
            "chunk_id": chunk_id(
                lit(source_type), "source_path", "semantic_path", *extra_key_columns
            ),
            "estimated_tokens": estimated_tokens("text"),
        }
    )


def piecewise_chunks(
    sections: DataFrame, source_type: str, max_chars: int
) -> DataFrame:
    """Split each section's ``text`` into numbered chunks; oversized sections get a part number in ``chunk_title``."""
    chunks = (
        sections.withColumn("overlong", length("text") > max_chars)
        .select(
            "*",
            posexplode(split_into_chunks(col("text"), max_chars)).alias(
                "index", "piece_text"
            ),
        )
        .withColumns({"piece": col("index") + 1, "text": col("piece_text")})
    )
    part_suffix = when(col("overlong"), concat_text(" (part ", col("piece"), ")"))
    titled_chunks = chunks.withColumn(
        "chunk_title", concat_ws("", "chunk_title", part_suffix)
    )
    return with_chunk_metadata(
        titled_chunks.drop("overlong", "index", "piece_text"), source_type, "piece"
    )
