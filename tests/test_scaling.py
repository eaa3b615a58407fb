"""Test that skew-safe operators match their standard equivalents and distribute hot keys across partitions."""

import random
import statistics
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from geopadron.scaling.components import connected_components
from geopadron.scaling.joins import broadcast_limit, skew_join
from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.scaling.windows import exact_medians, with_window_columns, top_rows
from geopadron.session import get_shared_folder
from tests.support import assert_same_rows, frame, collect_sorted_rows, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df):
    partition_sizes = [
        row[0]
        for row in df.groupBy(F.spark_partition_id()).count().select("count").collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, any_size, how):
    skewed_df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = frame(
        spark,
        [(7, "x"), (7, "y"), (None, "z"), (2, "w"), (999, "v")],
        "key int, value string",
    )
    assert collect_sorted_rows(
        skew_join(skewed_df, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_skew_join_distributes_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(200_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(200_000).selectExpr("id AS key", "id AS value")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k", **NO_COALESCING}
    ):
        assert broadcast_limit(spark) == 1024
        assert largest_task_share(skewed_df.join(lookup_df, "key")) > 0.5
        assert largest_task_share(skew_join(skewed_df, lookup_df, "key")) < 0.25


def test_skew_join_distributes_key_with_few_rows_but_high_fanout(spark):
    df = spark.range(100_000).selectExpr("id", "if(id < 1000, 0, id) AS key")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **NO_COALESCING}
    ):
        assert (
            largest_task_share(
                skew_join(df, df.toDF("other", "key"), "key", many_to_many=True)
            )
            < 0.35
        )


def test_materialize_with_metrics_reports_rows_bytes_and_custom_metrics(spark):
    df = frame(
        spark,
        [("x" * 1000, [[1.0] * 500]), (None, None)],
        "text string, nested array<array<double>>",
    )
    result = materialize_with_metrics(df, longest=F.max(F.length("text")))
    assert (result.rows, result.metrics) == (2, {"longest": 1000})
    assert 5_000 < result.bytes < 5_200
    assert materialize_with_metrics(df.filter("false")).bytes == 0


@pytest.mark.parametrize("by", [[], ["team"]])
def test_with_window_columns_matches_standard_window(spark, any_size, by):
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", None, f"t{n % 40}"]),
            start + timedelta(microseconds=n % 7),
            n % 5 or None,
        )
        for n in range(400)
    ]
    df = frame(spark, rows, "id int, team string, at timestamp_ntz, value int")
    ordered_window = Window.partitionBy(*by).orderBy("at", "id")
    expected_df = df.select(
        "*",
        F.sum("id").over(ordered_window),
        F.count("*").over(Window.partitionBy(*by)),
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
    )
    window_columns = {
        "running": {"a": "id"},
        "total": {"b": F.lit(1)},
        "lag": {"c": "value"},
        "lead": {"d": "value"},
    }
    assert collect_sorted_rows(
        with_window_columns(df, by, ["at", "id"], **window_columns)
    ) == collect_sorted_rows(expected_df)


def test_global_row_numbering_uses_multiple_partitions(spark):
    with settings(spark, NO_COALESCING):
        numbered_df = with_window_columns(
            spark.range(100_000), [], ["id"], running={"line": F.lit(1)}
        )
        assert largest_task_share(numbered_df.filter("line = id + 1")) < 0.35
    assert numbered_df.filter("line != id + 1").count() == 0
    assert numbered_df.toArrow()["line"].to_pylist() == list(range(1, 100_001))


def test_top_rows_limits_before_the_shuffle(spark, capsys):
    top_rows(
        spark.range(100).selectExpr("id", "id % 2 AS team"), ["team"], ["id"], 3, "rank"
    ).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_medians_are_exact(spark, any_size):
    rng = random.Random(2)
    hot_key_values = [rng.random() for _ in range(300)]
    groups = {
        "one": [5.0],
        "two": [1.0, 2.0],
        "ties": [1.0, 3.0, 3.0, 3.0],
        "hot": hot_key_values,
    }
    rows = [
        (name, value, -value) for name, values in groups.items() for value in values
    ]
    result_df = exact_medians(
        frame(spark, rows, "name string, a double, b double"), ["name"], ["a", "b"]
    )
    medians = {name: statistics.median(values) for name, values in groups.items()}
    assert_same_rows(
        result_df,
        [(name, len(groups[name]), medians[name], -medians[name]) for name in groups],
        0,
    )


def test_connected_components_of_long_chain_star_and_pair(spark, any_size):
    chain = list(range(300))
    random.Random(3).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2001, 2000),
        (2000, 2001),
    ]
    edges_df = frame(spark, [*edges, (5000, 5000), (1, None)], "a int, b int")
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(300)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_empty_graph_has_no_components(spark):
    assert connected_components(frame(spark, [], "a string, b string")).collect() == []


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
