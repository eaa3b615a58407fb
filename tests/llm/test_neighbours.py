"""Tests for nearest-neighbour search with one-bit quantization, checked against brute force."""

import numpy as np
import pytest

from geopadron.llm.neighbours import BitIndex, distance_bounds, nearest_neighbours
from geopadron.llm.queries import nearest_embeddings
from tests.support import assert_same_rows, run_duckdb, frame, collect_sorted_rows

VECTORS = "vec_id long, embedding array<float>"


def assert_recall(results, vectors, query_ids, k=10):
    """Assert that results are correctly ranked, distances are exact and recall@k is at least 98%."""
    hits = 0
    for query_id in query_ids:
        distances = {
            key: float(np.linalg.norm(np.subtract(vector, vectors[query_id])))
            for key, vector in vectors.items()
        }
        exact_ranking = sorted(
            vectors.keys() - {query_id}, key=lambda key: (distances[key], key)
        )
        ranks, ids, scores = zip(*(row[1:] for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, k + 1)) and list(ids) == [
            key for key in exact_ranking if key in ids
        ]
        assert scores == pytest.approx([distances[key] for key in ids], rel=1e-12)
        hits += len(set(ids) & set(exact_ranking[:k]))
    assert hits >= 0.98 * k * len(query_ids)


def test_recall_on_stored_embeddings(spark, data_dir):
    vectors = dict(
        collect_sorted_rows(
            run_duckdb(data_dir, "SELECT vec_id, embedding FROM embeddings")
        )
    )
    assert_recall(
        collect_sorted_rows(nearest_embeddings(spark, data_dir)),
        vectors,
        [key for key in vectors if key % 100 == 0],
    )


def test_recall_across_blocks_with_clustered_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr("geopadron.llm.neighbours.BLOCK_BYTES", 400_000)
    rng = np.random.default_rng(1)
    points = (
        50
        + 5 * rng.standard_normal((6, 300))[rng.integers(0, 6, 900)]
        + rng.standard_normal((900, 300))
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = frame(spark, vectors.items(), VECTORS)
    assert_recall(
        collect_sorted_rows(BitIndex.build(df).search(df.filter("vec_id % 5 = 0"))),
        vectors,
        range(0, 900, 5),
    )


def test_lower_bound_holds_and_prunes_most_vectors(spark):
    points = np.random.default_rng(2).standard_normal((3_000, 64)).astype(np.float32)
    index = BitIndex.build(frame(spark, enumerate(points.tolist()), VECTORS))
    bounds = distance_bounds(
        index.entries.toArrow().sort_by("vec_id"),
        points[:20],
        index.quantizer,
        confidence=3,
    )
    lower_bounds = np.array([low for _, low in bounds])
    squared_distances = np.square(points[:20, None] - points).sum(axis=2)
    assert (lower_bounds <= squared_distances).mean() > 0.995
    assert (lower_bounds <= np.sort(squared_distances)[:, 10:11]).mean() < 0.1


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [1, 3]), (3, [1, -3]), (4, [3e38, 0])]
    edge_case_rows = enumerate(
        [None, [0, -0.0], [1, None], [1, float("nan")], [float("-inf"), 1], [], [1]], 5
    )
    df = frame(
        spark, [*valid_rows, *edge_case_rows, (None, [1, 1])], VECTORS
    ).selectExpr("*", "0 AS vector", "1 AS code")
    result = nearest_neighbours(
        df, df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    )
    assert_same_rows(
        result, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, float(np.float32(3e38)))]
    )


def test_mixed_dimension_vectors_are_not_silently_dropped(spark):
    df = frame(
        spark,
        [(1, [1, 0]), (2, [1, 3]), (3, [1, 7]), (4, [1, 1, 1]), (5, [1, 1, 3])],
        VECTORS,
    )
    result = nearest_neighbours(df, df, k=1)
    assert_same_rows(
        result,
        [
            (1, 1, 2, 3.0),
            (2, 1, 1, 3.0),
            (3, 1, 2, 4.0),
            (4, 1, 5, 2.0),
            (5, 1, 4, 2.0),
        ],
    )
    with pytest.raises(ValueError, match="of 2 and of 3"):
        BitIndex.build(df)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    df = frame(spark, rows, VECTORS)
    assert BitIndex.build(df).search(df).collect() == []
