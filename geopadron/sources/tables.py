"""Readers for the input tables in a data folder. See the README for their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopadron.scaling.lineage import ensure_parallelism


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw registry. Cleaning is expensive per row, so even one small file is partitioned across cores."""
    return ensure_parallelism(read_table(spark, data_dir, "registry"), "record_id")


def read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the address gazetteer, partitioned across cores."""
    return ensure_parallelism(read_table(spark, data_dir, "gazetteer"), "gaz_id")
