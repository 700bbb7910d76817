"""Queries that run each operator on a full table with production settings. Each takes a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    isnull,
    lit,
    raise_error,
    sha2,
    size,
    try_element_at,
    when,
)

from casewright.llm.decontamination import build_index, compute_contamination
from casewright.llm.files import list_files
from casewright.llm.html_extraction import extract_main_text
from casewright.llm.jaccard_join import jaccard_join
from casewright.llm.labelled import Holdout
from casewright.llm.line_dedup import deduplicate_lines
from casewright.llm.mixing import assign_cyclic_weights, build_mix_plan
from casewright.llm.neighbours import build_multi_index, search_multi_index
from casewright.llm.quality import fit_quality_model, quality
from casewright.llm.tasks import limit_arrow_batch_size
from casewright.llm.toxicity import fit_lexicon, toxicity
from casewright.llm.warc_reader import read_warc, resolve_revisits
from casewright.llm.warc_writer import PAGE_ID_FIELD, write_warc
from casewright.plans.lineage import checkpoint_frame, new_scratch_dir
from casewright.sources.files import repartition_large_file

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_HOLDOUT = Holdout(folds=3, remainder=1)
QUALITY_CUTOFF = 0.5
TOXICITY_HOLDOUT = Holdout(folds=4, remainder=2)
TOXICITY_CUTOFF = 0.3
NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir`` and limit the size of the Arrow batches sent to Python."""
    limit_arrow_batch_size(spark)
    path = f"{sf_dir}/{table_name}.parquet"
    return repartition_large_file(spark.read.parquet(path), path)


def _predict_labels(
    docs: DataFrame, score: Column, holdout: Holdout, cutoff: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", holdout.contains().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= cutoff).cast("int"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_join(read_table(spark, sf_dir, "documents")).classes()


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search_multi_index(build_multi_index(vectors), queries, NEIGHBOURS)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, sf_dir, "documents")
    return build_mix_plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matching item ids."""
    index = build_index(
        read_table(spark, sf_dir, "documents"), new_scratch_dir(spark, "postings")
    )
    return compute_contamination(index, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the documents, keeping the first occurrence."""
    return deduplicate_lines(read_table(spark, sf_dir, "documents")).drop("removed")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record. Any invalid record raises an error."""
    archive_dir = new_scratch_dir(spark, "archives")
    write_warc(read_table(spark, sf_dir, "pages"), archive_dir)
    records = resolve_revisits(
        checkpoint_frame(
            read_warc(list_files(spark, archive_dir, "*.warc.gz"), keep_payloads=False)
        )
    )
    record_error = raise_error(concat_ws(" ", "path", "offset", "error"))

    def extract_page_id(fields_col: str) -> Column:
        return try_element_at(fields_col, lit(PAGE_ID_FIELD.lower())).cast("bigint")

    return records.select(
        when(isnull("error"), extract_page_id("fields"))
        .otherwise(record_error)
        .alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("original_fields").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(
        docs,
        QUALITY_HOLDOUT.training_labels(read_table(spark, sf_dir, "labels"), "quality"),
    )
    return _predict_labels(docs, quality(spark, model), QUALITY_HOLDOUT, QUALITY_CUTOFF)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = fit_lexicon(
        docs,
        TOXICITY_HOLDOUT.training_labels(read_table(spark, sf_dir, "labels"), "toxic"),
    )
    return _predict_labels(
        docs, toxicity(spark, lexicon), TOXICITY_HOLDOUT, TOXICITY_CUTOFF
    )
