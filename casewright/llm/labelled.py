"""Select labelled examples for training the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, crc32, when

from casewright.llm.sampling import bounded_sample
from casewright.plans.lineage import checkpoint_with_metric


@dataclass(frozen=True)
class Holdout:
    """A holdout split of the documents whose id, cast to string, has a CRC-32 of ``remainder`` modulo ``folds``."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        """Return whether a row is in the holdout set. Null ids are never held out."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label_col`` (aliased to ``label``) for rows outside the holdout set."""
        return labels.filter(~self.contains()).select(
            "doc_id", col(label_col).alias("label")
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct (``text``, ``label``) pairs by hashing ``doc_id``.

    Skips labels other than 0 and 1, ids with conflicting labels, null ids and null texts. If an id has several texts,
    the minimum is used. Only the sampled ids are broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    )
    eligible = doc_labels.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    eligible, num_eligible = checkpoint_with_metric(eligible, count("*"))
    sampled = bounded_sample(eligible, "doc_id", max_examples, num_eligible)
    examples = (
        docs.select("doc_id", "text")
        .filter("text is not null")
        .join(broadcast(sampled), "doc_id")
    )
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )
