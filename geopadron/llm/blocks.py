"""Shuffle small per-shingle records in packed blocks to avoid Spark's per-row overhead.

Each task packs the records for a bucket into a single row of binary columns. Spark groups those rows
by bucket, and the number of buckets scales with the input so that every bucket fits in a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron.llm.words import (
    to_binary_array,
    to_bytes_and_offsets,
    release_memory,
    run_starts,
)
from geopadron.session import task_count

RECORDS_PER_BUCKET = 2_000_000
SAMPLED_ROWS = 2_000
MIN_SAMPLE_HITS = 10
MAX_HOT_KEYS = 200_000


class BlockSchema:
    """Field names and NumPy dtypes of the records in a block."""

    def __init__(self, **fields: DTypeLike):
        self.fields = fields
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in fields)])

    def pack(
        self, hashes: np.ndarray, buckets: int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Partition records by ``hashes`` and pack them into one row per non-empty bucket."""
        bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        starts = run_starts(bucket_ids[order])
        offsets = np.append(starts, len(order))
        typed_columns = zip(columns, self.fields.values(), strict=True)
        packed = (
            to_binary_array(column.astype(dtype, copy=False)[order], offsets)
            for column, dtype in typed_columns
        )
        return pa.record_batch(
            [pa.array(bucket_ids[order[starts]], pa.int32()), *packed],
            ["bucket", *self.fields],
        )

    def unpack(self, blocks: pa.Table) -> list[np.ndarray]:
        """Unpack blocks into one NumPy array per field."""
        return [
            to_bytes_and_offsets(blocks[name].combine_chunks())[0].view(dtype)
            for name, dtype in self.fields.items()
        ]


def bucket_count(spark: SparkSession, num_records: float) -> int:
    """Return a bucket count that bounds task memory, with at least one bucket per shuffle partition."""
    return max(math.ceil(num_records / RECORDS_PER_BUCKET), task_count(spark))


def apply_per_bucket(
    blocks: DataFrame,
    buckets: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bucket's blocks. Above four buckets per shuffle partition, buckets share tasks."""

    def process_bucket(table: pa.Table) -> pa.Table:
        release_memory()
        return pa.Table.from_batches([func(table)])

    num_partitions = min(buckets, 4 * task_count(blocks.sparkSession))
    return (
        blocks.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def sample_rows(df: DataFrame, num_rows: int, *keys: str) -> tuple[DataFrame, int]:
    """Return a hash sample of about ``SAMPLED_ROWS`` rows, independent of partitioning, and its sampling weight."""
    weight = max(math.ceil(num_rows / SAMPLED_ROWS), 1)
    return df.filter(F.pmod(F.xxhash64(*keys), F.lit(weight)) == 0), weight


def find_hot_keys(sample: DataFrame, *extra_aggs: Column) -> pa.Table:
    """Return (key, hits, extra_aggs...) for up to ``MAX_HOT_KEYS`` of the sample's most frequent keys, sorted by key.

    These keys should be spread across all buckets to avoid skew. Any other key occurs in under about 1% of rows.
    """
    key_counts = (
        sample.groupBy("key")
        .agg(F.count("*").alias("hits"), *extra_aggs)
        .filter(F.col("hits") >= MIN_SAMPLE_HITS)
    )
    return (
        key_counts.orderBy(F.desc("hits"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
        .sort_by("key")
    )


def look_up(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes in ``keys`` and in the sorted, signed array ``sorted_keys``."""
    keys = keys.view(np.int64)
    low_bits_mask = (1 << 20) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[sorted_keys & low_bits_mask] = True
    candidates = np.flatnonzero(prefilter[keys & low_bits_mask])
    positions = np.minimum(
        np.searchsorted(sorted_keys, keys[candidates]), len(sorted_keys) - 1
    )
    is_match = sorted_keys[positions] == keys[candidates]
    return candidates[is_match], positions[is_match]


def mark_first_occurrences(seen: set[tuple], *columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each row not already in ``seen``. Updates ``seen`` in place."""
    is_new = np.zeros(len(columns[0]), bool)
    for i, values in enumerate(zip(*(column.tolist() for column in columns))):
        is_new[i] = values not in seen
        seen.add(values)
    return is_new


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of keys that appear more than once."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask
