"""Test that yearly batches are balanced across all cores, regardless of input partitioning."""

from pyspark.sql import functions as F

from geopadron.jobs.merging import iter_pending_year_batches
from geopadron.sources.commits import OutputFolder


def test_year_in_single_partition_is_repartitioned_evenly(spark, tmp_path):
    uploaded_at_expr = (
        "make_timestamp_ntz(2021 + int(id div 30000), 6, 1, 0, 0, 0) AS uploaded_at"
    )
    df = spark.range(60_000, numPartitions=2).selectExpr("id", uploaded_at_expr)
    batches = list(
        iter_pending_year_batches(
            OutputFolder(spark, str(tmp_path)), df, "uploaded_at", "id"
        )
    )
    assert [label[:10] for label, _ in batches] == ["2021_30000", "2022_30000"]
    for _, batch_df in batches:
        partition_sizes = [
            size
            for _, size in batch_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 30_000
        assert (
            max(partition_sizes) <= 1.5 * 30_000 / spark.sparkContext.defaultParallelism
        )
