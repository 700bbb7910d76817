"""Document quality scoring by a weighted k-nearest-neighbour vote in a latent semantic space.

Term frequencies are weighted by corpus-wide inverse document frequency (IDF) and projected onto the top singular
vectors of the labelled examples. The example vectors are broadcast, and each task multiplies blocks of its documents
by all of them, so the cosine similarities are exact and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from casewright.llm.labelled import sample_labelled_docs
from casewright.llm.tasks import Batches, split_batches, share, slice_texts_by_bytes
from casewright.llm.text_features import FEATURES, term_frequencies

# Caps the number of training examples, which bounds both training memory and model size.
MAX_EXAMPLES = 6000
DIMENSIONS = 64
NEIGHBOURS = 15
# Votes are weighted by cosine similarity raised to this power, so a few close examples outweigh many distant ones.
SHARPNESS = 8
_BLOCK_PRODUCTS = 2**20
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """``projection`` maps term frequencies to the latent space, in which ``examples`` have unit length."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalise_rows(term_frequencies(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of positive labels among each vector's k nearest examples, including ties."""
        scores = np.full(len(vectors), (self.labels.sum() + 1) / (len(self.labels) + 2))
        if not len(self.labels):
            return scores
        k = min(self.neighbours, len(self.labels))
        block_size = _BLOCK_PRODUCTS // len(self.labels) + 1
        for start in range(0, len(vectors), block_size):
            cosines = vectors[start : start + block_size] @ self.examples.T
            threshold = np.maximum(
                np.partition(cosines, -k, axis=1)[:, -k] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            rows, neighbours = np.divmod(
                np.flatnonzero(cosines >= threshold[:, None]), len(self.labels)
            )
            weights = cosines[rows, neighbours] ** SHARPNESS
            total, positive = (
                np.bincount(rows, w, len(cosines))
                for w in (weights, weights * self.labels[neighbours])
            )
            np.divide(
                positive, total, out=scores[start : start + block_size], where=total > 0
            )
        return scores


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature. Each task emits one count per feature."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        counts = np.zeros(FEATURES + 1, np.int64)
        for batch in split_batches(batches):
            counts += np.append(
                np.count_nonzero(term_frequencies(batch["text"]), axis=0), len(batch)
            )
        yield pa.record_batch({"feature": np.arange(len(counts)), "documents": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, documents bigint"
    )
    counts = np.zeros(FEATURES + 1)
    for feature, doc_count in (
        partial_counts.groupBy("feature").sum("documents").collect()
    ):
        counts[feature] = doc_count
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _collect_term_frequencies(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the examples' term frequencies and labels in a deterministic order based only on their content."""

    def encode_sparse_rows(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows = term_frequencies(batch["text"])
            features = pa.array(
                [np.flatnonzero(row).astype("<u2").tobytes() for row in rows]
            )
            values = pa.array([row[row > 0].astype("<f4").tobytes() for row in rows])
            yield batch.select(["order", "label"]).append_column(
                "features", features
            ).append_column("values", values)

    hashed_df = examples.withColumn("order", xxhash64("text"))
    rows = sorted(
        hashed_df.mapInArrow(
            encode_sparse_rows,
            "order bigint, label int, features binary, values binary",
        ).collect()
    )
    frequencies = np.zeros((len(rows), FEATURES), np.float32)
    for dense_row, row in zip(frequencies, rows):
        dense_row[np.frombuffer(row.features, "<u2")] = np.frombuffer(row.values, "<f4")
    return frequencies, np.array([row.label for row in rows], float)


def _top_singular_vectors(
    matrix: np.ndarray, dimensions: int, num_iterations: int = 8
) -> np.ndarray:
    """Return the top right singular vectors as columns, by subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = (
        np.random.RandomState(0)
        .standard_normal((matrix.shape[1], 2 * dimensions))
        .astype(matrix.dtype)
    )
    for _ in range(num_iterations):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:dimensions].T


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    num_neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit on up to ``max_examples`` documents with ``labels`` (``doc_id``, ``label``); see ``sample_labelled_docs``."""
    idf = compute_idf(docs)
    matrix, example_labels = _collect_term_frequencies(
        sample_labelled_docs(docs, labels, max_examples)
    )
    matrix *= idf
    components = _top_singular_vectors(_normalise_rows(matrix), dimensions)
    examples = _normalise_rows((matrix @ components).astype(float))
    return QualityModel(
        idf[:, None] * components, examples, example_labels, num_neighbours
    )


def quality(spark: SparkSession, model: QualityModel) -> Column:
    """Return a quality score from 0 to 1 for the full text in the ``text`` column.

    A text with no similar example, such as a null or blank one, falls back to the smoothed fraction of positive labels
    among the examples. With no examples, the fallback is 0.5.
    """
    load_model = share(spark, model)

    @arrow_udf("double")
    def neighbour_vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch):
                yield pa.array(model.vote(model.embed(batch[row_slice])))

    return neighbour_vote("text")
