"""Detect benchmark contamination in a training corpus using a positional inverted index.

The index is partitioned by document: each row is a self-contained segment covering a few megabytes of text. It is built
and searched without a shuffle, and very frequent words cause no skew because they are spread across all segments. A
stored index can be reused for any number of benchmarks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from casewright.llm.documents import select_with_text_hash
from casewright.llm.files import open_file, write_files
from casewright.llm.postings import Phrases, Segment
from casewright.llm.spans import (
    SPANS_TYPE,
    covered_positions,
    positions_to_spans,
    total_length,
)
from casewright.llm.tasks import Batches, split_batches
from casewright.operators.keyed import broadcast_if_small
from casewright.plans.lineage import (
    checkpoint_frame,
    checkpoint_with_metric,
    new_scratch_dir,
)

WINDOW_WORDS = 10
# Approximate bytes of benchmark text per stored block of windows. A task reads one block at a time.
BENCHMARK_BLOCK_BYTES = 2 * 2**20
# Each segment is a large row, so Parquet must check the row group size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def _wrap_as_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def build_index(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Index every word of every row. Write the index to a new ``folder`` as Parquet if given, otherwise checkpoint it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null text has no words.
    Each row is treated as a separate document, regardless of its id.
    """

    def build_segments(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            segment = Segment.from_texts(batch["text"])
            documents = batch.drop_columns("text").append_column(
                "n_words", pa.array(segment.document_lengths)
            )
            columns = {
                "documents": _wrap_as_list_array(documents.to_struct_array()),
                "terms": pc.binary_join(_wrap_as_list_array(segment.terms), " "),
                "counts": [segment.counts.astype("<i4").tobytes()],
                "positions": [segment.positions.astype("<i4").tobytes()],
            }
            yield pa.record_batch(columns)

    documents_type = "array<struct<doc_id: bigint, text_hash: bigint, n_words: bigint>>"
    schema = (
        f"documents {documents_type}, terms string, counts binary, positions binary"
    )
    index = (
        select_with_text_hash(docs)
        .mapInArrow(build_segments, schema)
        .withColumn("segment", monotonically_increasing_id())
    )
    if folder is None:
        return checkpoint_frame(index)
    index.write.options(**_PARQUET_OPTIONS).parquet(folder)
    return docs.sparkSession.read.schema(index.schema).parquet(folder)


def _segment(row: pa.RecordBatch) -> Segment:
    counts, positions = (
        np.frombuffer(row[name][0].as_buffer(), "<i4")
        for name in ("counts", "positions")
    )
    terms = pc.split_pattern(row["terms"], " ").flatten()[: len(counts)]
    return Segment(terms, counts, positions, row["n_words"].flatten().to_numpy())


def _write_window_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> list[str]:
    """Split benchmark items into windows on the executors, write them to shared storage and return the block paths."""

    def write_block(batches: Batches, stream: pa.NativeFile) -> Batches:
        item_ids, texts = (
            column.combine_chunks() for column in pa.Table.from_batches(batches).columns
        )
        phrases = Phrases.from_items(item_ids, texts, window)
        phrases.write(stream)
        yield pa.record_batch({"windows": [len(phrases.items)]})

    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    ).distinct()
    items, size = checkpoint_with_metric(
        items.filter("text != ''"), F.sum(octet_length(concat("item_id", "text")))
    )
    blocks = items.repartition((size or 0) // block_bytes + 1)
    folder = new_scratch_dir(items.sparkSession, "windows")
    return [
        block.path
        for block in write_files(
            blocks, folder, ".arrow", write_block, "windows bigint"
        ).collect()
    ]


def _search_index(index: DataFrame, block_paths: list[str], slop: int) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        @lru_cache(maxsize=1)
        def read_block(path: str) -> Phrases:
            with open_file(path) as stream:
                return Phrases.read(stream)

        for row in (
            batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
        ):
            segment = _segment(row)
            groups = (
                (phrases, hits)
                for phrases in map(read_block, block_paths)
                for hits in segment.matches(phrases, slop)
            )
            for phrases, hits in groups:
                hits = np.unique(hits, axis=0).astype(np.int32)
                doc_item_pairs, span_offsets = np.unique(
                    hits[:, :2], axis=0, return_index=True
                )
                spans = pa.StructArray.from_arrays(
                    [hits[:, 2], hits[:, 3]], ["start", "end"]
                )
                columns = {
                    "segment": pa.repeat(row["segment"][0], len(doc_item_pairs)),
                    "ordinal": doc_item_pairs[:, 0],
                    "doc_id": row["doc_id"].flatten().take(doc_item_pairs[:, 0]),
                    "text_hash": row["text_hash"].flatten().take(doc_item_pairs[:, 0]),
                    "item_id": phrases.item_ids.take(doc_item_pairs[:, 1]),
                    "spans": pa.ListArray.from_arrays(
                        np.append(span_offsets, len(hits)), spans
                    ),
                }
                yield pa.record_batch(columns)

    doc_columns = (f"documents.{name}" for name in ("doc_id", "text_hash", "n_words"))
    schema = f"segment bigint, ordinal int, doc_id bigint, text_hash bigint, item_id string, spans {SPANS_TYPE}"
    return index.select(
        "segment", *doc_columns, "terms", "counts", "positions"
    ).mapInArrow(search_partition, schema)


def _find_match_spans(
    index: DataFrame, benchmark: DataFrame, window: int, slop: int, block_bytes: int
) -> DataFrame:
    """Return the ``spans`` where an item's windows occur in a document, in one or more rows per document and item."""
    if window < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative."
        )
    return _search_index(
        index, _write_window_blocks(benchmark, window, block_bytes), slop
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the span of each match of a window from ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item; a shorter item with at least one word is a single window. With
    ``slop=0`` it must match as an exact phrase; otherwise in order, with at most ``slop`` other words in between.
    ``start`` (inclusive) and ``end`` (exclusive) are zero-based word offsets in the document. Item ids are returned as
    strings, with null replaced by "".
    """
    matches = _find_match_spans(index, benchmark, window, slop, block_bytes)
    spans = matches.select("segment", "ordinal", "doc_id", "item_id", inline("spans"))
    return spans.distinct().drop("segment", "ordinal")


def compute_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Aggregate the matches described in ``find_matches`` into one row per indexed document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the ``spans`` of those words, and the
    sorted matching ``item_ids``. An empty benchmark or an item without words produces no matches.
    """
    hits = (
        _find_match_spans(index, benchmark, window, slop, block_bytes)
        .groupBy("segment", "ordinal")
        .agg(
            covered_positions(flatten(collect_set("spans"))).alias("covered"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    hits = hits.withColumn("spans", positions_to_spans("covered")).drop("covered")
    documents = index.select(
        "segment", posexplode("documents").alias("ordinal", "document")
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return documents.join(hits, ["segment", "ordinal"], "left").select(
        "document.doc_id",
        "document.n_words",
        total_length(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, preserving all columns."""
    matches = _find_match_spans(
        build_index(docs), benchmark, window, slop, BENCHMARK_BLOCK_BYTES
    )
    contaminated = broadcast_if_small(
        matches.select(struct("doc_id", "text_hash").alias("document")).distinct()
    )
    join_key = struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )
    return docs.join(contaminated, join_key == contaminated["document"], "left_anti")
