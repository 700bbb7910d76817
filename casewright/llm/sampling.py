"""Deterministic sampling with a bounded sample size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(
    df: DataFrame, key: str, sample_size: int, row_count: int
) -> DataFrame:
    """Return the first ``sample_size`` of ``row_count`` rows, ordered by a hash of their unique ``key``.

    A hash prefilter sends only about twice the sample size to the final merge task, regardless of the partition count.
    """
    key_hash = xxhash64(key)
    max_hash = (
        min(2**64 * (2 * sample_size + 100) // max(row_count, 1), 2**64 - 1) - 2**63
    )
    return df.filter(key_hash <= max_hash).orderBy(key_hash, key).limit(sample_size)
