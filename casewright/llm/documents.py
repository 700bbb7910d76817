"""Keys for identifying documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64


def select_with_text_hash(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, adding a ``text_hash`` for joining results that omit the text back to the row."""
    return docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )


def null_safe_key(column_name: str, *extra_columns: Column | str) -> Column:
    """Build a null-safe struct key for joining and sorting. Nulls in ``column_name`` sort last."""
    return struct(isnull(column_name).alias("is_null"), column_name, *extra_columns)
