"""A quality classifier: Gaussian-kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) turn the kernel machine into a fixed-size linear model. Its
normal equations are sums over rows, so training uses every labelled document and collects only the sums. Isotonic
regression on the closed-form leave-one-out scores then maps a raw score to the fraction of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.llm.frames import limit_arrow_batches, split_by_keys
from geopadron.llm.words import (
    to_bytes_and_offsets,
    distinct_per_group,
    tokenize,
    hash_ngrams,
    hash_words,
    iter_chunks,
    positions_in_groups,
    sum_per_group,
)
from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.session import task_count

STATISTICS = (
    "length",
    "shortness",
    "word_length",
    "short_words",
    "long_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "word_concentration",
    "repeated_triples",
)
CALIBRATION_STEPS = 500
ROWS_PER_PRODUCT = 2_000

# Byte classes, in order: capitals, digits, punctuation, symbols and line breaks.
_BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features: cosines of random projections, whose inner products approximate a Gaussian kernel."""

    directions: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.directions + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over random features, and a monotonic calibration curve from raw score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add or replace ``score_col`` with the probability that each full text is good. Nulls score as empty text."""

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_chunks(batches):
                raw_scores = (self.features(text_statistics(texts)) * self.weights).sum(
                    axis=1
                )
                yield pa.array(
                    np.interp(raw_scores, self.scores, self.probabilities).round(9)
                )

        limit_arrow_batches(docs.sparkSession)
        score_udf = F.arrow_udf(predict_proba, "double").asNondeterministic()
        return docs.withColumn(score_col, score_udf(F.col(text_col).cast("string")))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    dimensions: int = 512,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents whose id has a label of 0 or 1. Scores depend only on the text.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Null ids and labels are dropped,
    multiple labels for one id are averaged, and duplicate documents each count as an example. If there are no
    labelled documents, every score is 0.5.
    """
    limit_arrow_batches(docs.sparkSession)
    doc_id = F.col(id_col).cast("string")
    doc_labels_df = labels.select(
        doc_id.alias("doc_id"), F.col(label_col).cast("double").alias("label")
    )
    doc_labels_df = doc_labels_df.filter("label BETWEEN 0 AND 1")
    candidates_df, _ = split_by_keys(docs, doc_id, doc_labels_df.select("doc_id"))
    doc_labels_df = doc_labels_df.groupBy("doc_id").agg(F.avg("label").alias("label"))
    statistics = F.arrow_udf(_compute_batch_statistics, "array<double>")(
        F.col(text_col).cast("string")
    )
    examples = candidates_df.select(
        doc_id.alias("doc_id"), statistics.alias("statistics")
    ).join(doc_labels_df, "doc_id")
    stddevs = F.array(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    )
    examples = materialize_with_metrics(examples.drop("doc_id"), spreads=stddevs)

    # Round because the last digits depend on row order, and apply a lower bound for near-constant statistics.
    scale = (
        np.array(
            [max(round(stddev or 0, 6), 0.02) for stddev in examples.metrics["spreads"]]
        )
        * bandwidth
    )
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((len(STATISTICS), dimensions)) / scale[:, None]
    features = FourierFeatures(directions, rng.uniform(0, 2 * np.pi, dimensions))
    if not examples.rows:
        return QualityModel(
            features, np.zeros(dimensions), np.zeros(1), np.full(1, 0.5)
        )

    train_df = examples.frame.coalesce(task_count(docs.sparkSession))
    equations = _normal_equations(train_df, features)
    inverse = ridge_inverse(equations[:, :-1], ridge)
    weights = inverse @ equations[:, -1]
    return QualityModel(
        features,
        weights,
        *isotonic_fit(*_score_histogram(train_df, features, weights, inverse)),
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Ratios are square-rooted to keep small values discriminative."""
    words = tokenize(texts)
    text_sizes = np.diff(to_bytes_and_offsets(texts)[1])
    word_counts = words.counts
    word_lengths = words.ends - words.starts
    hashes = hash_words(words)

    num_classes = len(_BYTE_KINDS) + 1
    class_by_byte = np.zeros(256, np.int64)
    for class_id, class_bytes in enumerate(_BYTE_KINDS, 1):
        class_by_byte[list(class_bytes)] = class_id
    bin_ids = class_by_byte.take(words.data) + (
        np.arange(len(texts)) * num_classes
    ).repeat(text_sizes)
    byte_ratios = np.bincount(bin_ids, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    ).T[1:] / np.maximum(text_sizes, 1)

    _, term_freqs, distinct_counts = distinct_per_group(hashes, word_counts)
    trigram_counts = np.maximum(word_counts - 2, 0)
    is_trigram_start = positions_in_groups(word_counts) < trigram_counts.repeat(
        word_counts
    )
    distinct_trigrams = distinct_per_group(
        hash_ngrams(hashes, 3)[is_trigram_start[:-2]], trigram_counts
    )[2]
    denom = np.maximum(word_counts, 1)
    ratios = (
        sum_per_group(word_lengths <= 3, word_counts) / denom,
        sum_per_group(word_lengths > 20, word_counts) / denom,
        *byte_ratios,
        sum_per_group(term_freqs * (term_freqs - 1), distinct_counts) / denom**2,
        (trigram_counts - distinct_trigrams) / np.maximum(trigram_counts, 1),
    )
    # Length features saturate, so a text far longer than any training example still resembles the long ones.
    length_features = (
        word_counts / (200 + word_counts),
        20 / (20 + word_counts),
        np.log1p(sum_per_group(word_lengths, word_counts) / denom),
    )
    return np.column_stack([*length_features, *np.sqrt(ratios)])


def ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Invert a Gram matrix with ``ridge`` added to its diagonal."""
    # Starting Spark forks this process, after which the threaded LU behind np.linalg.inv deadlocks in OpenBLAS 0.3.30.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + ridge) @ eigenvectors.T


def isotonic_fit(
    scores: np.ndarray, outcomes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return its knots. Scores must be ascending."""
    pools = []
    for score, outcome, weight in zip(scores, outcomes, weights):
        low, total = score, outcome * weight
        while pools and pools[-1][2] / pools[-1][3] >= total / weight:
            low, _, pooled_total, pooled_weight = pools.pop()
            total, weight = total + pooled_total, weight + pooled_weight
        pools.append((low, score, total, weight))
    knots = {
        endpoint: total / weight
        for low, high, total, weight in pools
        for endpoint in (low, high)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _compute_batch_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in iter_chunks(batches):
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        yield pa.ListArray.from_arrays(offsets, text_statistics(texts).ravel())


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_PRODUCT):
            chunk = batch.slice(start, ROWS_PER_PRODUCT)
            yield features(
                chunk["statistics"].flatten().to_numpy().reshape(len(chunk), -1)
            ), chunk["label"].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the matrix [Z'Z | Z'y] from per-partition partial sums, reducing each matrix row in a single task."""
    num_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            inputs.T @ np.column_stack([inputs, labels])
            for inputs, labels in _iter_feature_batches(batches, features)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"line": np.arange(num_features), "values": pa.array(list(total))}
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        values = (
            partials["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partials), -1)
        )
        return pa.table(
            {"line": partials["line"][:1], "values": pa.array([values.sum(axis=0)])}
        )

    schema = "line long, values array<double>"
    matrix_rows = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("line")
        .applyInArrow(merge_partials, schema)
        .toArrow()
    )
    return (
        matrix_rows.sort_by("line")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(num_features, num_features + 1)
    )


def _score_histogram(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[np.ndarray]:
    """Return the leave-one-out score, mean label and row count for each of at most 2 * CALIBRATION_STEPS + 1 bins."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for inputs, labels in _iter_feature_batches(batches, features):
            leverage = (inputs @ inverse * inputs).sum(axis=1)
            scores = np.clip(
                (inputs @ weights - leverage * labels) / (1 - leverage), -0.5, 1.5
            )
            yield pa.record_batch(
                {
                    "score": np.rint(scores * CALIBRATION_STEPS) / CALIBRATION_STEPS,
                    "label": labels,
                }
            )

    bins = examples.mapInArrow(
        score_leave_one_out, "score double, label double"
    ).groupBy("score")
    return [
        column.to_numpy()
        for column in bins.agg(F.avg("label"), F.count("*"))
        .toArrow()
        .sort_by("score")
        .columns
    ]
