"""Skew-resistant equi-joins that keep hot keys from overloading a single task."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron.scaling.lineage import (
    MeasuredDataFrame,
    estimated_bytes,
    materialize,
    materialize_with_metrics,
)
from geopadron.schema import quoted, unique_column_name
from geopadron.session import task_count

SAMPLE_FRACTION = 0.01
MIN_ROWS_PER_SALT = 2_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# The Bloom filter uses one 64-bit word per few keys. Hitting the size cap only raises the false positive rate.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 1 << 19
# A join hash table cannot spill, so cap its size per task. Each row's slot overhead counts towards the cap.
MAX_HASHED_BYTES = 96 << 20
HASH_SLOT_BYTES = 48


def skew_join(
    left: DataFrame,
    right: DataFrame | MeasuredDataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    many_to_many: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Join ``left``, whose keys may be heavily skewed, to ``right`` (inner, left, left_semi or left_anti).

    The right side is checkpointed and measured. If it fits within ``spark.sql.autoBroadcastJoinThreshold``,
    it is broadcast and ``left`` is not shuffled. Otherwise, hot keys are salted on the left and only
    their matching rows on the right are replicated for each salt.

    Hot keys are estimated from a sample of ``left``, or read from ``sizes`` (the key columns and a
    count named ``records``) if provided. They affect only the partitioning, never the result.
    With ``many_to_many``, a key is weighted by its joined row count rather than its left row count.
    If the right side's keys are ``unique``, a hash join avoids the sort where ``choose_join_hint`` allows it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    keys = [on] if isinstance(on, str) else list(on)
    right = (
        right
        if isinstance(right, MeasuredDataFrame)
        else materialize_with_metrics(right)
    )
    if right.bytes <= broadcast_limit(left.sparkSession):
        return left.join(F.broadcast(right.frame), keys, how)

    # Cast keys to the left side's types so that equal keys hash identically on all sides.
    left_schema = left.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).cast(left_schema[key].dataType) for key in keys))
    if sizes is None:
        sizes = (
            left.select(*keys)
            .sample(SAMPLE_FRACTION, seed=0)
            .withColumn("records", F.lit(1 / SAMPLE_FRACTION))
        )
    salt_counts = _salt_counts_by_key_hash(
        key_hash, sizes, right.frame if many_to_many else None
    )
    join_hint = choose_join_hint(right) if unique else "merge"
    if not salt_counts:
        return _shuffle_join(left, right.frame, keys, how, join_hint)

    is_hot = key_hash.isin(*salt_counts)
    num_salts = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )[key_hash]
    # Salt with a row hash rather than a random number to keep task retries deterministic.
    hashable_cols = [
        quoted(name)
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_col = unique_column_name(left, "_salt")
    salted_left = left.withColumn(
        salt_col, F.when(is_hot, F.pmod(F.hash(*hashable_cols), num_salts)).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_right = right.frame.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return _shuffle_join(
        salted_left, replicated_right, [*keys, salt_col], how, join_hint
    ).drop(salt_col)


def size_aware_join(
    left: DataFrame,
    right: DataFrame | MeasuredDataFrame,
    on: str | list[str],
    how: str = "inner",
    unique: bool = False,
) -> DataFrame:
    """Join like ``skew_join`` but skip hot key detection, for a left side that is expensive to compute twice.

    Best suited to mostly distinct keys; adaptive query execution handles any remaining skew.
    """
    right = (
        right
        if isinstance(right, MeasuredDataFrame)
        else materialize_with_metrics(right)
    )
    if right.bytes <= broadcast_limit(left.sparkSession):
        return left.join(F.broadcast(right.frame), on, how)
    return _shuffle_join(
        left, right.frame, on, how, choose_join_hint(right) if unique else "merge"
    )


def choose_join_hint(table: MeasuredDataFrame, partitions: int | None = None) -> str:
    """Return the join hint for a table with unique keys: shuffle hash if its partitions are small, else sort-merge."""
    partitions = partitions or int(
        table.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        "shuffle_hash"
        if table.bytes + HASH_SLOT_BYTES * table.rows <= MAX_HASHED_BYTES * partitions
        else "merge"
    )


def bloom_filter_join(
    left: DataFrame, right: DataFrame, on: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Left join wide rows with a low match rate, using ``size_aware_join``, or ``skew_join`` if ``sizes`` is given.

    If the right side is too large to broadcast, a Bloom filter of its keys is broadcast instead, and rows
    that cannot match bypass the shuffle. In that case the left side is read twice.
    """
    right, threshold = materialize_with_metrics(right), broadcast_limit(
        left.sparkSession
    )

    def left_join(df: DataFrame) -> DataFrame:
        return (
            size_aware_join(df, right, on, "left")
            if sizes is None
            else skew_join(df, right, on, "left", sizes)
        )

    if not 0 <= threshold < right.bytes:
        return left_join(left)

    key_hash = (
        f"xxhash64(CAST({quoted(on)} AS {left.schema[on].dataType.simpleString()}))"
    )
    num_words = min(right.rows // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    word_index = F.expr(f"int(({key_hash} >>> 18) % {num_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    masks = (
        left.sparkSession.range(num_words)
        .selectExpr("id", "0L AS bits")
        .union(right.frame.select(word_index, mask))
    )
    words = masks.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    bloom_filter = materialize(
        words.agg(F.expr("sort_array(collect_list(struct(id, bits))).bits AS words"))
    )
    # A scalar subquery lets the predicate be pushed down, so upstream steps still process each row only once.
    may_match = F.get(bloom_filter.scalar(), word_index).bitwiseAND(mask) == mask
    return left_join(left.filter(may_match)).unionByName(
        left.filter(~may_match), allowMissingColumns=True
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str, join_hint: str
) -> DataFrame:
    """Join without letting Spark broadcast either side based on size estimates, which ignore exploded rows."""
    may_broadcast = min(
        estimated_bytes(left), estimated_bytes(right)
    ) <= broadcast_limit(left.sparkSession)
    return left.join(
        right.hint(join_hint) if may_broadcast or join_hint != "merge" else right,
        on,
        how,
    )


def _salt_counts_by_key_hash(
    key_hash: Column, sizes: DataFrame, right: DataFrame | None
) -> dict[int, int]:
    """Return the number of salts, by key hash, for keys exceeding a quarter of the average rows per task."""
    weights = sizes.select(key_hash.alias("key"), "records")
    if right is not None:
        left_counts = weights.groupBy("key").agg(F.sum("records").alias("own"))
        joined_counts = left_counts.join(
            right.groupBy(key_hash.alias("key")).count(), "key", "left"
        )
        weights = joined_counts.selectExpr(
            "key", "own * coalesce(count, 1D) AS records"
        )
    counts = weights.rollup("key").agg(F.sum("records").alias("size"))
    top_counts = dict(counts.orderBy(F.desc("size")).limit(MAX_HOT_KEYS + 1).collect())
    rows_per_salt = max(
        top_counts.pop(None, 0) / (4 * task_count(sizes.sparkSession)),
        MIN_ROWS_PER_SALT,
    )
    return {
        key: math.ceil(size / rows_per_salt)
        for key, size in top_counts.items()
        if size > rows_per_salt
    }
