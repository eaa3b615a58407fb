"""Checkpointing and query plan helpers that control when and how often a DataFrame is computed."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from geopadron.schema import quoted
from geopadron.session import get_shared_folder

MIN_BYTES_PER_TASK = 8 << 20
# Spark's default size estimate for a table without statistics.
UNKNOWN_BYTES = 2**63 - 1


@dataclass(frozen=True)
class MeasuredDataFrame:
    """A checkpointed DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]


def materialize(df: DataFrame, release: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint folder so that it survives executor loss.

    Upstream shuffle files are no longer needed afterwards. With ``release``, Spark deletes them immediately
    rather than at a later garbage collection, which matters when chaining steps as large as the input.
    """
    get_shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    if release:
        df.rdd.cleanShuffleDependencies()
    return _with_bounded_estimate(checkpointed)


def materialize_with_metrics(
    df: DataFrame, release: bool = False, **metrics: Column
) -> MeasuredDataFrame:
    """Materialize a DataFrame, collecting its row count, uncompressed size and extra aggregates in the same pass."""
    row_bytes = " + ".join(
        _bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    metrics |= {"_rows": F.expr("count(*)"), "_bytes": F.expr(f"sum({row_bytes})")}
    observation_name = uuid.uuid4().hex
    observed = df.observe(
        observation_name, *(value.alias(key) for key, value in metrics.items())
    )
    checkpointed = materialize(observed, release)
    # An Observation object would wait for a listener event, and in Spark 4.1 it leaves the session
    # unserialisable, which breaks ML models trained afterwards.
    metric_values = json.loads(
        observed._jdf.queryExecution().observedMetrics().apply(observation_name).json()
    )
    row_count = metric_values.pop("_rows")
    size_bytes = metric_values.pop("_bytes") or 0
    # Coalesce small results, or every read would launch as many tasks as the stage that wrote them.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK,
    )
    return MeasuredDataFrame(
        checkpointed.coalesce(num_partitions), row_count, size_bytes, metric_values
    )


def evaluated_once(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimization barrier that blocks predicate pushdown.

    Catalyst pushes a filter on a computed column down to the scan by inlining the column's whole
    expression. For long chains of regular expressions that doubles the work. The barrier also
    blocks column pruning, so select the required columns first.
    """
    return df.selectExpr("inline(array(struct(*)))")


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan or checkpoint across all cores if it has too few partitions.

    Large inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys) if df.rdd.getNumPartitions() * 2 <= cores else df
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. It may be far too high or too low."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _with_bounded_estimate(checkpointed: DataFrame) -> DataFrame:
    """Drop the size estimate a checkpoint inherited from its plan if it exceeds ``UNKNOWN_BYTES``.

    Spark estimates a join's size as the product of its inputs, using arbitrary-precision integers. In iterative
    joins the number of digits would multiply on every iteration, until the driver runs out of memory.
    """
    if estimated_bytes(checkpointed) <= UNKNOWN_BYTES:
        return checkpointed
    spark = checkpointed.sparkSession
    scan = checkpointed._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(scan.rdd(), scan.schema(), False),
        spark,
    )


def _bytes_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(dtype, StructType):
        field_sizes = (
            _bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in dtype
        )
        return f"(16L + {' + '.join(field_sizes)})"
    if isinstance(dtype, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {_bytes_sql('item', dtype.elementType)}), 8)"
    if isinstance(dtype, (MapType, VariantType)):
        return _bytes_sql(f"to_json({expr})", StringType())
    return "8L"
