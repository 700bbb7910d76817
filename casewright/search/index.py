"""Search index construction: chunk the manuals, select trial subsets and estimate embedding cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    grouping,
    lit,
    nullif,
    sha2,
    when,
)

from casewright.functions.chunks import (
    CHARS_PER_TOKEN,
    MAX_CHUNK_CHARS,
    estimated_tokens,
)
from casewright.manuals import (
    code_tree,
    coding_guidelines,
    sentencing,
    statutes,
    term_index,
)
from casewright.manuals.catalogues import Catalogues
from casewright.operators.frames import union_by_name
from casewright.operators.keyed import first_per_key, top_n_per_key
from casewright.operators.merge import merge_rows
from casewright.operators.plugins import Plugin
from casewright.search.embedding import with_embedding
from casewright.search.ranking import usable_vector
from casewright.search.requests import SOURCE_TYPES
from casewright.sources.layouts import TABLE_SCHEMAS

PRICE_PER_MILLION_TOKENS = 0.13
TRIAL_CHUNKS_PER_SOURCE = 50
TRIAL_CHUNKS_PER_INDEX = 120

# Maps each source type to its chunker and input catalogue.
_CHUNKERS = {
    "guidelines": (coding_guidelines.guideline_chunks, "coding_sections"),
    "tabular": (code_tree.code_chunks, "code_nodes"),
    "index": (term_index.term_chunks, "term_nodes"),
    "ussg": (sentencing.manual_chunks, "sentencing_pages"),
    "usc_title18": (statutes.statute_chunks, "statute_sections"),
}


def build_index_chunks(
    files: DataFrame,
    source_types: Sequence[str],
    index_name: str,
    max_chars: int = MAX_CHUNK_CHARS,
) -> DataFrame:
    """Chunk the manuals into ``search_chunks`` rows without vectors. Deduplicate by id, keeping the last chunk."""
    catalogues = Catalogues(files)
    chunks = union_by_name(
        chunker(catalogues[name], max_chars)
        for chunker, name in map(_CHUNKERS.get, source_types)
    )
    deduped = first_per_key(chunks, ["chunk_id"], [desc("position")]).withColumn(
        "index_name", lit(index_name)
    )
    return deduped.to(TABLE_SCHEMAS["search_chunks"].schema)


def with_stored_vectors(
    chunks: DataFrame, stored: DataFrame, dimensions: int
) -> DataFrame:
    """Attach the stored vector to each chunk whose id and text are unchanged, if that vector is valid."""
    digest = sha2("text", 256).alias("digest")
    vectors = stored.select(
        "chunk_id",
        digest,
        usable_vector("content_vector", dimensions).alias("content_vector"),
    )
    return (
        chunks.drop("content_vector")
        .select("*", digest)
        .join(vectors, ["chunk_id", "digest"], "left")
        .drop("digest")
    )


def upsert_embedded_chunks(stored: DataFrame, embedded: DataFrame) -> DataFrame:
    """Upsert chunks into the index and add each row's merge ``action``. Chunks that failed to embed are skipped."""
    return merge_rows(stored, embedded.filter("embedding_error is null"), "chunk_id")


def build_updated_index(
    files: DataFrame,
    stored: DataFrame,
    source_types: Sequence[str],
    index_name: str,
    embedder: Plugin,
) -> DataFrame:
    """Chunk and embed the manuals, then upsert the result into the stored chunks of the given source types."""
    embedded = with_embedding(
        build_index_chunks(files, source_types, index_name), embedder
    )
    return upsert_embedded_chunks(
        stored.filter(col("source_type").isin(*source_types)), embedded
    )


def upload_order() -> list[Column | str]:
    """Return the sort keys for an index's chunks: source type (known types first), then file path and id."""
    source_order = nullif(
        array_position(lit(list(SOURCE_TYPES)), col("source_type")), lit(0)
    )
    return [source_order.asc_nulls_last(), "source_type", "source_path", "chunk_id"]


def select_balanced_chunks(
    chunks: DataFrame,
    per_source: int | None = TRIAL_CHUNKS_PER_SOURCE,
    per_index: int | None = TRIAL_CHUNKS_PER_INDEX,
) -> DataFrame:
    """Select the first chunks for a trial, limited per source (``source_rank``), then per index (``position``)."""
    if per_source is not None:
        chunks = top_n_per_key(
            chunks,
            ["index_name", "source_type"],
            ["source_path", "chunk_id"],
            per_source,
            "source_rank",
        )
    if per_index is not None:
        chunks = top_n_per_key(
            chunks, ["index_name"], upload_order(), per_index, "position"
        )
    return chunks


def compute_chunk_stats(
    chunks: DataFrame,
    price_per_million: float = PRICE_PER_MILLION_TOKENS,
    chars_per_token: float = CHARS_PER_TOKEN,
) -> DataFrame:
    """Compute each index's chunk count, estimated tokens and embedding cost per ``level``: total, source and year."""
    index = "index_name"
    source = "source_type"
    year = "source_year"
    base_counts = chunks.groupBy(index, source, year).agg(
        count("*").alias("chunks"),
        F.sum(estimated_tokens("text", chars_per_token)).alias("tokens"),
    )
    level = (
        when(grouping(source) == 0, "source")
        .when(grouping(year) == 0, "year")
        .otherwise("total")
    )
    return (
        base_counts.groupingSets(
            [[index], [index, source], [index, year]], index, source, year
        )
        .agg(
            level.alias("level"),
            F.sum("chunks").alias("chunk_count"),
            F.sum("tokens").alias("estimated_tokens"),
        )
        .filter("level != 'year' or source_year is not null")
        .select(
            index,
            "level",
            coalesce(source, col(year).cast("string"), lit("all")).alias("group_value"),
            "chunk_count",
            "estimated_tokens",
            (col("estimated_tokens") * price_per_million / 1e6).alias("estimated_cost"),
        )
    )
