"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim their next
free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard
moves few rows between the other shards. Assigning a row takes one hash and one lookup.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.schema import unique_column_name

TABLE_SIZE = 65_537
# Cap the size of the lookup table because it is broadcast.
MAX_TABLE_SIZE = 5_000_000


def build_lookup_table(
    shards: int | Iterable[int], size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard id for each slot, given a shard count or shard ids in any order.

    With at least 100 slots per shard, slot counts differ by at most 1%.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime up to {MAX_TABLE_SIZE}")
    if not 1 <= len(shard_ids) <= size:
        raise ValueError(
            "there must be at least one shard, and at least one slot for each"
        )

    # In a prime-sized table any stride visits every slot, so an offset and a stride define a full permutation.
    digests = [
        int.from_bytes(hashlib.sha256(str(shard_id).encode()).digest())
        for shard_id in shard_ids
    ]
    next_slots = [digest % size for digest in digests]
    strides = [digest // size % (size - 1) + 1 for digest in digests]
    lookup_table = [None] * size
    for iteration in range(size):
        shard_index = iteration % len(shard_ids)
        while lookup_table[next_slots[shard_index]] is not None:
            next_slots[shard_index] = (
                next_slots[shard_index] + strides[shard_index]
            ) % size
        lookup_table[next_slots[shard_index]] = shard_ids[shard_index]
    return lookup_table


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns, without a shuffle.

    Both depend only on the key cast to string, so rows with equal keys, including nulls, always share a shard.
    """
    slot_col = unique_column_name(df, "_slot")
    shard_col = unique_column_name(df, "_shard")
    shard_by_slot = pa.array(build_lookup_table(shards, size), pa.int32())
    lookup_table = pa.table(
        {slot_col: pa.array(range(size), pa.int32()), shard_col: shard_by_slot}
    )
    key_slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int")
    joined_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(lookup_table)),
        key_slot == F.col(slot_col),
    )
    return joined_df.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def write_shards(
    df: DataFrame,
    path: str,
    shards: int | Iterable[int],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Write ``df`` to the new directory ``path`` as Parquet partitioned by shard, and read it back.

    A shard that is too large for one task, for example because of a hot key, is split across several tasks.
    """
    sharded_df = assign_shards(df, shards, key, size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
