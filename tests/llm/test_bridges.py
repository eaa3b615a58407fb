"""Test the search for nearby shingle pairs against a brute-force reference implementation."""

import random
from dataclasses import replace

import numpy as np
import pytest

from geopadron.llm.other_sources import find_shingle_pair_postings
from geopadron.scaling.lineage import materialize_with_metrics
from tests.support import collect_sorted_rows

REACH = 7


def brute_force_bridge_matches(segments, bridges):
    for doc_id, start, keys in segments:
        run_boundaries = [
            pos
            for pos, key in enumerate(keys)
            if keys[max(pos - 1, 0) : pos + 2] != [key] * 3
        ]
        for left in run_boundaries:
            for right in run_boundaries:
                if 0 < right - left <= REACH and doc_id < bridges.get(
                    (keys[left], keys[right]), -1
                ):
                    yield doc_id, start, left, keys[left], keys[right]


@pytest.mark.parametrize("weight", [-1, 1 << 60], ids=["broadcast", "joined"])
def test_shingle_pair_postings_match_brute_force(spark, weight):
    rng = random.Random(5)
    hashes = [rng.getrandbits(64) - (1 << 63) for _ in range(12)]
    segments = [
        (n // 2, n % 2 * 90, rng.choices(hashes, [12] + [1] * 11, k=n % 40))
        for n in range(120)
    ]
    bridges = {tuple(rng.sample(hashes, 2)): rng.randrange(70) for _ in range(25)}

    segment_rows = [
        (doc_id, start, np.array(keys, np.int64).tobytes())
        for doc_id, start, keys in segments
    ]
    segments_df = spark.createDataFrame(
        segment_rows, "doc_id long, start long, shingles binary"
    )
    bridge_rows = [(*shingle_pair, latest) for shingle_pair, latest in bridges.items()]
    materialized_bridges = materialize_with_metrics(
        spark.createDataFrame(bridge_rows, "key long, partner long, latest long")
    )

    expected = sorted(brute_force_bridge_matches(segments, bridges))
    assert len(expected) > 100
    assert (
        sorted(
            collect_sorted_rows(
                find_shingle_pair_postings(
                    segments_df, replace(materialized_bridges, bytes=weight), REACH
                )
            )
        )
        == expected
    )
