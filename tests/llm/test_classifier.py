"""Test the quality classifier's components against direct computation, and its accuracy on held-out labels."""

import random
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from geopadron.llm.classifier import (
    FourierFeatures,
    fit_quality_model,
    isotonic_fit,
    text_statistics,
)
from geopadron.llm.queries import quality_scores
from tests.llm.texts import make_documents_df, random_words
from tests.support import run_duckdb, frame, collect_sorted_rows

LABELS = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    features = FourierFeatures(
        rng.standard_normal((3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )
    points = rng.standard_normal((5, 3))
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 2)
    assert features(points) @ features(points).T == pytest.approx(kernel, abs=0.04)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    scores, probabilities = isotonic_fit(
        np.arange(5.0), np.array([0, 0.8, 0.6, 0.2, 1]), np.array([1, 1, 1, 2, 1])
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        [0, 1, 3, 4],
        pytest.approx([0, 0.45, 0.45, 1]),
    )


def test_ridge_inverse_completes_after_fork():
    script = """
import subprocess
import numpy as np
from geopadron.llm.classifier import ridge_inverse

gram = np.ones((512, 512))
subprocess.run(["true"], preexec_fn=lambda: None)
assert np.allclose(ridge_inverse(gram, 0.1) @ (gram + 0.1 * np.eye(512)), np.eye(512))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )


def test_text_statistics_are_independent_of_batching():
    texts = [None, "one", "", "a b", "A b c A b c!!\n", " ", "x y z w"]
    batch_stats = text_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    assert batch_stats.tolist() == [
        text_statistics(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]


def test_model_matches_closed_form_ridge_and_scores_edge_cases(spark):
    rng = random.Random(1)
    good_texts = [" ".join(random_words(rng, rng.randint(40, 400))) for _ in range(60)]
    texts = [
        *good_texts,
        *(text.replace(" ", "$$$ ") for text in good_texts[:20]),
        *("spam " * n for n in range(50, 70)),
        None,
        "",
    ]
    targets = [int(doc_id < 60) for doc_id in range(len(texts))]
    labels = frame(
        spark, [*enumerate(targets), (0, 1), (1, None), (None, 0), (999, 0)], LABELS
    )
    model = fit_quality_model(make_documents_df(spark, texts), labels, dimensions=64)
    features = model.features(text_statistics(pa.array(texts)))
    assert model.weights == pytest.approx(
        np.linalg.solve(features.T @ features + 0.1 * np.eye(64), features.T @ targets)
    )

    model = fit_quality_model(make_documents_df(spark, texts), labels)
    unseen_texts = [
        random_words(rng, 200),
        random_words(rng, 300_000),
        "ham " * 60,
        "$$$ ".join(random_words(rng, 99)),
        None,
        "",
    ]
    scored_df = model.score(
        make_documents_df(spark, unseen_texts).selectExpr("*", "'stale' AS score")
    )
    scores = [
        score for _, score in collect_sorted_rows(scored_df.select("doc_id", "score"))
    ]
    assert [score >= 0.7 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert scores[-1] == scores[-2] and all(0 <= score <= 1 for score in scores)


def test_model_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(make_documents_df(spark, []), frame(spark, [], LABELS))
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, ["text"])).select("score")
    ) == [(0.5,)]
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_held_out_accuracy(spark, data_dir):
    predictions = {
        doc_id: values
        for doc_id, *values in collect_sorted_rows(quality_scores(spark, data_dir))
    }
    assert len(predictions) == len(run_duckdb(data_dir, "SELECT doc_id FROM documents"))
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.7)
    labels = collect_sorted_rows(
        run_duckdb(data_dir, "SELECT doc_id, quality FROM labels")
    )
    is_correct = [
        predictions[doc_id][2] == quality
        for doc_id, quality in labels
        if predictions[doc_id][0]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
