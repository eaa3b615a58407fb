"""Represent conversations of any length as rows of bounded size, for operators that read turns in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from geopadron.llm.words import iter_chunks
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.scaling.windows import with_window_columns

TURNS_PER_PART = 1_024


def split_by_length(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations that fit in one part and longer conversations (None if there are none)."""
    counts_df = df.groupBy("conv_id").agg(F.count("*").alias("records"))
    long_convs = materialize_with_metrics(
        counts_df.where(F.col("records") > TURNS_PER_PART)
    )
    if not long_convs.rows:
        return df, None
    return tuple(
        skew_join(df, long_convs, "conv_id", how, long_convs.frame)
        for how in ("left_anti", "left_semi")
    )


def collect_conversations(df: DataFrame) -> DataFrame:
    """Aggregate (conv_id, turn) into (conv_id, part, is_last, previous, turns), sorting turns and skipping nulls."""
    conversations_df = df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return conversations_df.selectExpr(
        "conv_id",
        "0L AS part",
        "true AS is_last",
        "get(turns, -1) AS previous",
        "turns",
    )


def collect_conversation_parts(df: DataFrame) -> DataFrame:
    """Like ``collect_conversations``, but in parts of ``TURNS_PER_PART``; ``previous`` is the turn before each part.

    No single task sorts or holds an entire conversation, even one made up of duplicates of a single row.
    """
    turn_counts = materialize_with_metrics(
        df.where("turn IS NOT NULL").groupBy("conv_id", "turn").count()
    )
    window_cols = {
        "running": {"stop": "count"},
        "total": {"length": "count"},
        "lag": {"before": "turn"},
    }
    offsets_df = with_window_columns(turn_counts, ["conv_id"], ["turn"], **window_cols)
    part_size = TURNS_PER_PART
    # Duplicates of a turn occupy a contiguous range of positions, which may span several parts.
    exploded_df = offsets_df.selectExpr(
        "*",
        f"explode(sequence((stop - count) DIV {part_size}, (stop - 1) DIV {part_size})) AS part",
    )
    copies_expr = f"int(least(stop, (part + 1) * {part_size}) - greatest(stop - count, part * {part_size}))"
    return exploded_df.groupBy("conv_id", "part").agg(
        F.expr(f"max(length) <= (part + 1) * {part_size} AS is_last"),
        F.expr(
            f"min_by(if(stop - count < part * {part_size}, turn, before), stop) AS previous"
        ),
        F.expr(
            f"sort_array(flatten(collect_list(array_repeat(turn, {copies_expr})))) AS turns"
        ),
    )


def compute_group_digests(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    text_col: str,
    separator: str,
) -> DataFrame:
    """Compute the ``sha256`` of each group's texts, concatenated in order with ``separator``.

    Partial SHA-256 digests cannot be merged, so each group streams through a single task, one batch at a time.
    """
    schema = StructType(
        [*df.select(*group_cols).schema, StructField("sha256", StringType())]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_group(key: tuple, group: Iterator[tuple]) -> dict:
        digest = hashlib.sha256(next(group)[-1])
        for row in group:
            digest.update(separator.encode() + row[-1])
        return dict(zip(arrow_schema.names, (*key, digest.hexdigest())))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in iter_chunks(batches, text_col)
            for row in zip(*batch.to_pydict().values())
        )
        for chunk in batched(
            (hash_group(*group) for group in groupby(rows, itemgetter(slice(-1)))),
            10_000,
        ):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    sorted_df = df.repartition(*group_cols).sortWithinPartitions(*group_cols, order_col)
    return sorted_df.select(*group_cols, F.col(text_col).cast("binary")).mapInArrow(
        hash_partition, schema
    )
