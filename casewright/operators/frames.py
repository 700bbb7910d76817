"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    """Return the named column cast to ``data_type``, or a typed null if the column is missing."""
    return (col(name) if name in df.columns else lit(None)).cast(data_type)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated once per row.

    Spark inlines a regular column's expression into every filter that references it, but never inlines generator output.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
