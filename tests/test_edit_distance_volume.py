"""Tests that strings in small blocks are shuffled once rather than once per key."""

from geopadron.operators.edit_distance import find_similar_pairs
from tests.support import collect_sorted_rows, settings, shuffle_meter


def test_keys_of_small_blocks_are_not_shuffled(spark):
    names_df = spark.range(4_000).selectExpr(
        "id div 40 AS day", "concat(md5(string(id div 2)), id % 2) AS name"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffle_meter(
        spark
    ) as shuffle_metrics:
        pairs = collect_sorted_rows(find_similar_pairs(names_df, "day", "name"))
    assert [(a[:-1] == b[:-1], distance) for _, a, b, distance in pairs] == [
        (True, 1)
    ] * 2_000
    assert shuffle_metrics.bytes < 200 * 4_000
