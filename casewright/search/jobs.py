"""Jobs that build, re-embed and search the indexes in the ``search_chunks`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from casewright.functions.chunks import CHARS_PER_TOKEN, MAX_CHUNK_CHARS
from casewright.manuals.editions import filter_by_years
from casewright.operators.frames import union_by_name
from casewright.operators.merge import MERGE_ACTIONS
from casewright.operators.plugins import Plugin
from casewright.plans.concurrency import repartition_across_cores
from casewright.plans.lineage import checkpoint_frame
from casewright.search.embedding import (
    EMBEDDING_BATCH_SIZE,
    HashingEmbedder,
    with_embedding,
)
from casewright.search.index import (
    PRICE_PER_MILLION_TOKENS,
    select_balanced_chunks,
    compute_chunk_stats,
    build_index_chunks,
    upsert_embedded_chunks,
    with_stored_vectors,
)
from casewright.search.ranking import (
    DIMENSIONS,
    RANK_COLUMNS,
    hit_previews,
    hybrid_hits,
    request_contexts,
)
from casewright.search.requests import (
    CODING_SOURCES,
    LEGAL_SOURCES,
    SOURCE_TYPES,
    search_requests,
    text_requests,
)
from casewright.search.retriever import Retriever
from casewright.sources.layouts import SourceError
from casewright.sources.logs import get_distinct_calls
from casewright.sources.reports import RunReport, Summary
from casewright.sources.tables import Tables

DOMAIN_SOURCES = {"coding": CODING_SOURCES, "legal": LEGAL_SOURCES}


def _store_indexes(tables: Tables, chunks: DataFrame) -> None:
    """Commit all indexes, sorted by name within partitions so that searches can skip other indexes' data pages."""
    tables.stored("search_chunks").commit(chunks.sortWithinPartitions("index_name"))


def _upload_chunks(
    tables: Tables, report: RunReport, stored: DataFrame, embedded: DataFrame
) -> Summary:
    """Upsert embedded chunks in a single commit and report the ids of those that failed to embed."""
    embedded = checkpoint_frame(embedded)
    observation = Observation()
    action_counts = [
        count_if(col("action") == action).alias(action) for action in MERGE_ACTIONS
    ]
    _store_indexes(
        tables,
        upsert_embedded_chunks(stored, embedded)
        .observe(observation, *action_counts)
        .drop("action"),
    )
    failed = embedded.dropna(subset="embedding_error").select(
        "chunk_id", "embedding_error"
    )
    return {**observation.get, "failed": report.add_rows("failed", failed)}


def build_index(
    tables: Tables,
    output: str,
    *,
    domain: str,
    index_name: str | None = None,
    skip_sources: Sequence[str] = (),
    years: Sequence[int] = (),
    per_source_limit: int | None = None,
    limit: int | None = None,
    max_chunk_chars: int = MAX_CHUNK_CHARS,
    embedder: Plugin = HashingEmbedder(),
    dimensions: int = DIMENSIONS,
    batch_size: int = EMBEDDING_BATCH_SIZE,
    price_per_million: float = PRICE_PER_MILLION_TOKENS,
    chars_per_token: float = CHARS_PER_TOKEN,
    recreate: bool = False,
    dry_run: bool = False,
) -> Summary:
    """Chunk the coding or legal manuals, embed the chunks and upsert them into the stored index by chunk id.

    Chunks with unchanged text reuse their stored vectors; use ``reembed-chunks`` to switch models.
    ``recreate`` drops the existing chunks of this index only. A dry run only reports counts and estimated cost.
    """
    if domain not in DOMAIN_SOURCES or not set(skip_sources) < set(
        DOMAIN_SOURCES[domain]
    ):
        raise ValueError(
            f"Name a domain and skip only some of its sources: {DOMAIN_SOURCES}."
        )
    index_name = index_name or domain
    files = (
        filter_by_years(tables["source_files"], years)
        if years
        else tables["source_files"]
    )
    source_types = [
        source for source in DOMAIN_SOURCES[domain] if source not in skip_sources
    ]
    chunks = build_index_chunks(files, source_types, index_name, max_chunk_chars)
    chunks = checkpoint_frame(select_balanced_chunks(chunks, per_source_limit, limit))
    if chunks.isEmpty():
        raise SourceError(
            f"The manuals gave no chunks of {', '.join(source_types)}; the index is unchanged."
        )
    report = RunReport(tables, output, "build-index")
    stats_df = compute_chunk_stats(chunks, price_per_million, chars_per_token)
    stats = [row.asDict() for row in sorted(stats_df.collect())]
    if dry_run:
        return report.finish(chunks=stats, dry_run=True)
    stored = tables.or_empty("search_chunks")
    if recreate:
        stored = stored.filter(col("index_name") != index_name)
    chunks = checkpoint_frame(with_stored_vectors(chunks, stored, dimensions))
    to_embed = repartition_across_cores(
        chunks.filter("content_vector is null"), "chunk_id"
    )
    embedded = with_embedding(
        to_embed, embedder, dimensions=dimensions, batch_size=batch_size
    )
    upload_stats = _upload_chunks(
        tables,
        report,
        stored,
        union_by_name([embedded, chunks.dropna(subset="content_vector")]),
    )
    return report.finish(chunks=stats, dry_run=False, **upload_stats)


def reembed_chunks(
    tables: Tables,
    output: str,
    *,
    embedder: Plugin = HashingEmbedder(),
    dimensions: int = DIMENSIONS,
    batch_size: int = EMBEDDING_BATCH_SIZE,
) -> Summary:
    """Re-embed all stored chunks with another model. Failed chunks get a null vector to avoid mixing models."""
    report = RunReport(tables, output, "reembed-chunks")
    stored = tables["search_chunks"]
    embedded = checkpoint_frame(
        with_embedding(
            repartition_across_cores(stored, "chunk_id"),
            embedder,
            dimensions=dimensions,
            batch_size=batch_size,
        )
    )
    _store_indexes(tables, embedded.select(*stored.columns))
    failed = embedded.dropna(subset="embedding_error").select(
        "chunk_id", "embedding_error"
    )
    return report.finish(
        chunks=embedded.count(), failed=report.add_rows("failed", failed)
    )


def answer_searches(
    tables: Tables, output: str, *, dimensions: int = DIMENSIONS
) -> Summary:
    """Run hybrid search for the logged calls and write hits and contexts; report invalid calls with the reason."""
    report = RunReport(tables, output, "answer-searches")
    requests = checkpoint_frame(
        search_requests(get_distinct_calls(tables["service_calls"], "search"))
    )
    hits = checkpoint_frame(
        hybrid_hits(
            requests.filter("fault is null"),
            tables["search_chunks"],
            dimensions=dimensions,
        )
    )
    previews = hit_previews(hits.select(*RANK_COLUMNS), tables["search_chunks"])
    return report.finish(
        calls=report.add_rows("contexts", request_contexts(requests, hits), "parquet"),
        hits=report.add_rows("hits", previews, "parquet"),
        invalid_calls=report.add_rows(
            "invalid_calls", requests.dropna(subset="fault").select("call_id", "fault")
        ),
    )


def search_index(
    tables: Tables,
    output: str,
    *,
    queries: Sequence[str],
    index_name: str | None = None,
    k: int = 5,
    year: int | None = None,
    embedder: Plugin | None = None,
) -> Summary:
    """Run ad hoc queries against an index (all by default) and list each query's top ``k`` hits in the summary."""
    retriever = Retriever(tables["search_chunks"], SOURCE_TYPES, index_name, embedder)
    queries_df = tables.spark.createDataFrame(
        list(enumerate(queries)), "call_id int, text string"
    )
    hits = retriever.hits(text_requests(queries_df, "text", k, lit(year)), k)
    results = [{"query": query, "hits": []} for query in queries]
    for hit in (
        hit_previews(hits.select(*RANK_COLUMNS), retriever.index)
        .orderBy("rank")
        .take(k * len(queries))
    ):
        results[hit.call_id]["hits"].append(hit.asDict())
    return RunReport(tables, output, "search-index").finish(
        index_name=retriever.index_name, results=results
    )
