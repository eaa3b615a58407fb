"""Similarity self-join for texts within edit distance 2, avoiding a cross join within each block."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import (
    materialize,
    materialize_with_metrics,
    ensure_parallelism,
)
from geopadron.session import task_count

SEGMENT_COUNTS = (3, 6, 12, 24)
MAX_TEXTS_PER_KEY = 256
# Maximum size of a block processed within a single task, and the target number of texts per task.
MAX_TEXTS_PER_BLOCK = 4_096
TEXTS_PER_TASK = 100_000

# Possible length changes of two segments under two edits, given that the total length does not decrease.
_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2))


def find_similar_pairs(
    texts: DataFrame, block_column: str, text_column: str
) -> DataFrame:
    """Return (block, a, b, distance) with a < b for distinct rows in the same block at edit distance 1 or 2.

    Two edits can affect at most two segments of a text (Li, Deng, Wang and Feng, 2011). Each text is
    therefore indexed by what remains after removing any two segments, and probes the index with the
    keys its matches would have. Texts that share a hot key, such as a common surname, are split into
    finer segments and matched on those instead. Keys are shuffled only for large blocks.
    Pass a checkpointed DataFrame, since the input is read several times.
    """
    blocked_texts = texts.select(
        F.col(block_column).alias("block"), F.col(text_column).alias("text")
    ).filter("block IS NOT NULL")
    is_large = F.col("count") > MAX_TEXTS_PER_BLOCK
    block_sizes = materialize_with_metrics(
        blocked_texts.groupBy("block").count(),
        texts=F.sum("count"),
        large=F.count_if(is_large),
    )
    num_partitions = max(
        task_count(texts.sparkSession),
        (block_sizes.metrics["texts"] or 0) // TEXTS_PER_TASK,
    )
    if block_sizes.metrics["large"]:
        large_blocks = materialize_with_metrics(block_sizes.frame.filter(is_large))
        small_block_texts, large_block_texts = (
            skew_join(blocked_texts, large_blocks, "block", how)
            for how in ("left_anti", "left_semi")
        )
        pairs = _pairs_by_block(small_block_texts, num_partitions).union(
            _pairs_by_key(materialize(large_block_texts))
        )
    else:
        pairs = _pairs_by_block(blocked_texts, num_partitions)
    return pairs.distinct().withColumnRenamed("block", block_column)


def _pairs_by_block(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Find pairs by partitioning on block, so each text is shuffled once and its keys stay partition-local."""
    keyed = _explode_segment_keys(
        texts.repartition(num_partitions, "block"),
        SEGMENT_COUNTS[0],
        _LENGTH_DELTAS,
        "size = length AND shift = 0 AS own",
    )
    candidates = keyed.selectExpr(
        "*",
        "collect_list(if(own, text, NULL)) OVER (PARTITION BY key, block) AS listed",
    )
    return _filter_by_edit_distance(
        candidates.selectExpr("block", "text", "explode(listed) AS partner")
    )


def _pairs_by_key(pending: DataFrame) -> DataFrame:
    """Find pairs by shuffling on segment key, which scales to blocks of any size."""
    pair_dfs = []
    for num_segments in SEGMENT_COUNTS:
        pending = ensure_parallelism(pending, "block", "text")
        index_keys = _explode_segment_keys(pending, num_segments, _LENGTH_DELTAS[:1])
        probe_keys = _explode_segment_keys(pending, num_segments, _LENGTH_DELTAS)
        is_last_pass = num_segments == SEGMENT_COUNTS[-1]
        hot_keys = materialize_with_metrics(
            index_keys.groupBy("key")
            .count()
            .filter(f"count > {MAX_TEXTS_PER_KEY} AND NOT {is_last_pass}")
        )
        if not hot_keys.rows:
            pair_dfs.append(_join_similar_pairs(probe_keys, index_keys))
            break
        pair_dfs.append(
            _join_similar_pairs(
                probe_keys, skew_join(index_keys, hot_keys, "key", "left_anti")
            )
        )
        pending = materialize(
            skew_join(probe_keys, hot_keys, "key", "left_semi").drop("key").distinct()
        )
    return reduce(DataFrame.union, pair_dfs)


def _explode_segment_keys(
    texts: DataFrame,
    num_segments: int,
    length_deltas: tuple[tuple[int, int], ...],
    *extra_exprs: str,
) -> DataFrame:
    """Return (block, text, key), hashing the unedited segments for each edited segment pair and length delta."""
    splits = {
        (
            first,
            second,
            first_delta + second_delta,
            first_delta if second > first + 1 else 0,
        )
        for first, second in combinations(range(num_segments), 2)
        for first_delta, second_delta in length_deltas
    }
    splits_json = ",".join(str(list(split)) for split in sorted(splits))

    def start_sql(segment: str) -> str:
        return f"int(({segment}) * size div {num_segments})"

    prefix = f"left(text, {start_sql('first')})"
    middle = f"substr(text, {start_sql('first + 1')} + shift + 1, {start_sql('second')} - {start_sql('first + 1')})"
    suffix = f"right(text, size - {start_sql('second + 1')})"
    key_expr = (
        f"xxhash64(block, size, first, second, {prefix}, {middle}, {suffix}) AS key"
    )
    return (
        texts.selectExpr(
            "*",
            "length(text) AS length",
            f"explode(from_json('[{splits_json}]', 'array<array<int>>')) cut",
        )
        .selectExpr(
            "*",
            "cut[0] AS first",
            "cut[1] AS second",
            "length - cut[2] AS size",
            "cut[3] shift",
        )
        .filter("size >= 0")
        .selectExpr("block", "text", key_expr, *extra_exprs)
    )


def _join_similar_pairs(probe_keys: DataFrame, index_keys: DataFrame) -> DataFrame:
    return _filter_by_edit_distance(
        skew_join(
            probe_keys,
            index_keys.withColumnRenamed("text", "partner"),
            ["block", "key"],
            many_to_many=True,
        )
    )


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    distances = pairs.filter(
        "text > partner OR length(text) > length(partner)"
    ).selectExpr(
        "block",
        "least(text, partner) AS a",
        "greatest(text, partner) AS b",
        "levenshtein(text, partner, 2) distance",
    )
    return distances.filter("distance > 0")
