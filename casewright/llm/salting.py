"""Salted joins for skewed join keys.

Each key's rows are distributed across up to ``SALTS`` tasks by hashing the column ``salt_col``. The other side is
replicated only for the salts that actually occur for a key, so rare keys add no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, pmod

SALTS = 1024


def salts(salt_col: str) -> Column:
    """Aggregate a key's distinct salts into the column required by ``join_with_known_salts``."""
    return collect_set(_salt(salt_col)).alias("salts")


def _salt(salt_col: str) -> Column:
    return pmod(F.hash(salt_col), lit(SALTS))


def join_with_known_salts(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup_df``, which has few rows per key and lists each key's ``salts``."""
    replicated_df = lookup_df.withColumn("_salt", explode("salts")).drop("salts")
    return (
        rows.withColumn("_salt", _salt(salt_col))
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Compute each key's salts from ``rows``, then join to ``lookup_df`` using ``join_with_known_salts``."""
    return join_with_known_salts(
        rows,
        lookup_df.join(rows.groupBy(key).agg(salts(salt_col)), key),
        [key],
        salt_col,
        how,
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    min_size: int = 1,
    **aggregates: Column,
) -> DataFrame:
    """Add each key's ``group_size`` and aggregates to its rows, dropping keys with fewer than ``min_size`` rows."""
    agg_exprs = (
        expr.alias(name)
        for name, expr in {"group_size": count("*"), **aggregates}.items()
    )
    groups = rows.groupBy(*keys).agg(salts(salt_col), *agg_exprs)
    return join_with_known_salts(
        rows, groups.filter(col("group_size") >= min_size), keys, salt_col
    )
