"""Parallelism helpers for workloads where data size is a poor estimate of compute cost."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, names: Sequence[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``action`` for each name and return the results by name.

    The actions run concurrently, so one with few tasks does not leave executors idle.
    """
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` into at least one partition per core.

    Spark would otherwise process a small input in one task, however expensive each row is.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)
