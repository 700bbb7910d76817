"""Build a training mix from raw documents: ``python corpus_pipeline.py TABLES OUTPUT``.

The input directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage takes the Spark
session, the previous stage's output and that directory. Its result is written to the shared checkpoint directory and
read back, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from casewright.llm.decontamination import without_contaminated
from casewright.llm.jaccard_join import jaccard_join
from casewright.llm.line_dedup import drop_duplicate_lines
from casewright.llm.mixing import assign_cyclic_weights, mix_sources
from casewright.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_CUTOFF,
    TOXICITY_HOLDOUT,
    read_table,
)
from casewright.llm.toxicity import fit_lexicon, toxicity
from casewright.plans.lineage import new_scratch_dir
from casewright.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon fitted on the training labels. Null and empty texts are kept."""
    lexicon = fit_lexicon(
        docs,
        TOXICITY_HOLDOUT.training_labels(read_table(spark, sf_dir, "labels"), "toxic"),
    )
    return docs.filter(toxicity(spark, lexicon) < TOXICITY_CUTOFF)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows. Drop documents this empties, but keep those that had no text initially."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Rows with no words or no ID are kept."""
    return jaccard_join(docs).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering the copies in ``copy``. Documents with no words are excluded."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
