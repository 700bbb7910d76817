"""Read-only index build and search queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.plans.lineage import checkpoint_frame
from casewright.search.approximate import approximate_nearest_neighbors
from casewright.search.index import (
    select_balanced_chunks,
    compute_chunk_stats,
    build_updated_index,
)
from casewright.sources.logs import get_distinct_calls
from casewright.sources.tables import Tables


def _load_calls_and_chunks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return (
        get_distinct_calls(tables["service_calls"], "search"),
        tables["search_chunks"],
    )


def balanced_chunk_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks that a trial upload would select from each index."""
    selected = select_balanced_chunks(Tables(spark, data_dir)["search_chunks"])
    return selected.select(
        "chunk_id", "index_name", "source_type", "source_rank", "position"
    )


def index_chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and estimated embedding cost of each index."""
    return compute_chunk_stats(Tables(spark, data_dir)["search_chunks"])
