"""Test that the driver is not overloaded when Spark greatly overestimates or underestimates a plan's size."""

from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize
from tests.support import collect_sorted_rows, settings


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
        <= 63
    )
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]


def test_exploded_rows_are_not_broadcast_based_on_source_size_estimate(spark, capsys):
    exploded_df = spark.range(10).selectExpr(
        "explode(sequence(id * 1000, id * 1000 + 999)) AS key"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = skew_join(exploded_df, spark.range(10_000).toDF("key"), "key")
        joined_df.explain()
        assert joined_df.count() == 10_000
    assert "Broadcast" not in capsys.readouterr().out
