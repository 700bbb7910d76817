"""Per-key ranking, deduplication and skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

from casewright.functions import ColumnOrName
from casewright.operators.numbering import with_row_number
from casewright.plans.lineage import checkpoint_with_metric

MAX_BROADCAST_BYTES = 32 * 2**20
# Up to this many rows per key, Spark applies a window's limit before the shuffle as well.
MAX_WINDOW_LIMIT = 1_000
# Salt buckets are this many times smaller than a task, since several may hash to the same partition.
BUCKETS_PER_TASK = 8
MIN_BUCKET_ROWS = 200


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, numbered from 1 in ``rank_col``.

    A hot key is never shuffled whole into one task: up to ``MAX_WINDOW_LIMIT``, each task shuffles only its local
    top rows for the key; above that, the rows are numbered across range partitions.
    """
    if limit <= MAX_WINDOW_LIMIT:
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(col(rank_col) <= limit)
    ranked = with_row_number(df, keys, order_by, rank_col)
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed partitions
    across tasks. Splitting requires both sides to come directly from a shuffle, which is not the case for a table
    just grouped by the same keys. The extra, redundant join key forces a separate shuffle for such a table.
    """
    shuffle_key = F.hash(col(keys[0]).cast("string"))
    df, lookup_df = (side.withColumn("_route", shuffle_key) for side in (df, lookup_df))
    return df.join(lookup_df, [*keys, "_route"], how).drop("_route")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup_join`` but salt hot keys, for inputs whose duplicate rows must be preserved.

    Duplicates compress so well that AQE, which detects skew by byte size, leaves them in one task, so the keys are
    counted first. A hot key's rows are salted round-robin, and its lookup rows are replicated to every salt bucket.
    """
    key_hash = xxhash64(*(col(name).cast("string") for name in keys))
    hot_keys = _find_hot_keys(df, key_hash)
    if not hot_keys:
        return lookup_join(df, lookup_df, keys, how)
    bucket_count = coalesce(
        try_element_at(
            map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values()))), key_hash
        ),
        lit(1),
    )
    # Sort first so that salt assignment is deterministic across task retries.
    sorted_df = df.withColumn(
        "_salt", xxhash64(to_json(struct("*")))
    ).sortWithinPartitions("_salt")
    salted_df = sorted_df.withColumn(
        "_salt", monotonically_increasing_id() % bucket_count
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), bucket_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the salt bucket count for each key hash that fills at least two buckets.

    There are ``BUCKETS_PER_TASK`` buckets per shuffle partition, which bounds the number of hot keys.
    """
    total_buckets = BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = (
        df.select(explode(array(key_hash, lit(None))).alias("key"))
        .groupBy("key")
        .count()
    )
    top_counts = dict(counts.orderBy(desc("count"), "key").take(total_buckets + 1))
    bucket_size = max(top_counts.pop(None, 0) // total_buckets, MIN_BUCKET_ROWS)
    return {
        value: count // bucket_size
        for value, count in top_counts.items()
        if count >= 2 * bucket_size
    }


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its rows total at most ``max_bytes`` as JSON.

    AQE learns a table's size only after it has shuffled the other side too. Measuring first avoids shuffling a very
    large other side; a table over the threshold is joined normally.
    """
    df, size_bytes = checkpoint_with_metric(
        df, F.sum(octet_length(to_json(struct("*"))))
    )
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df
