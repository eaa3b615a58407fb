"""Skew-resistant window operations that avoid processing a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from geopadron.functions.text import ColumnOrName
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import MeasuredDataFrame, materialize_with_metrics
from geopadron.session import task_count

MIN_CHUNK_ROWS = 2_000
SAMPLES_PER_CHUNK = 20
# Spark numbers output files with five digits, and the file names must sort in chunk order.
MAX_CHUNKS = 50_000

# JSON timestamps have only millisecond precision by default.
_LOSSLESS_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

Keys = Sequence[ColumnOrName]
Columns = Mapping[str, ColumnOrName]


def top_rows(
    df: DataFrame, by: Keys, order: Keys, count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    For counts below 1,000, Spark also applies the limit before the shuffle, so a skewed group shuffles
    only ``count`` rows from each input partition.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= count)


def first_rows(df: DataFrame, by: Keys, order: Keys) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_rows(df, by, order, 1, "_rank").drop("_rank")


def latest_rows(df: DataFrame, by: Keys, order: Keys) -> DataFrame:
    """Return the last row of each group according to ``order``."""
    return first_rows(df, by, [F.desc(column) for column in order])


def with_window_columns(
    rows: DataFrame | MeasuredDataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    running: Columns | None = None,
    total: Columns | None = None,
    lag: Columns | None = None,
    lead: Columns | None = None,
) -> DataFrame:
    """Add running sums, group totals, lag and lead columns; each mapping is output name -> input column.

    A plain window sorts each group in one task. Here a large group is split into chunks of
    consecutive rows, the window runs per chunk, and one summary row per chunk carries the sums and
    boundary values across chunks. ``order`` must be unique within a group; if ``by`` is empty, the whole
    table is one group and the output is sorted. The input is read more than once, so pass a scan or a checkpoint.
    """
    running, total, lag, lead = (
        columns or {} for columns in (running, total, lag, lead)
    )
    df, row_count = (
        (rows.frame, rows.rows)
        if isinstance(rows, MeasuredDataFrame)
        else (rows, rows.count())
    )
    group_key = F.struct(*by or [F.lit(0).alias("everything")])
    order_key = F.struct(*order)
    boundaries = _find_boundaries(df, group_key, order_key, row_count)
    chunked = _assign_chunks(df, group_key, order_key, boundaries)

    chunk_window = Window.partitionBy("_group", "_chunk").orderBy(*order)
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        **{name: F.sum(value).over(running_window) for name, value in running.items()},
        **{name: F.sum(value).over(total_window) for name, value in total.items()},
        **{name: F.lag(value).over(chunk_window) for name, value in lag.items()},
        **{name: F.lead(value).over(chunk_window) for name, value in lead.items()},
    }
    if boundaries:
        group_window = Window.partitionBy("_group").orderBy("_chunk")
        preceding_chunks = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carry = F.struct(
            *(
                F.sum(F.sum(value)).over(preceding_chunks).alias(name)
                for name, value in running.items()
            ),
            *(
                F.sum(F.sum(value)).over(Window.partitionBy("_group")).alias(name)
                for name, value in total.items()
            ),
            *(
                F.lag(F.max_by(value, order_key)).over(group_window).alias(name)
                for name, value in lag.items()
            ),
            *(
                F.lead(F.min_by(value, order_key)).over(group_window).alias(name)
                for name, value in lead.items()
            ),
        )
        chunk_summaries = (
            chunked.filter(boundaries.is_cut)
            .groupBy("_group", "_chunk")
            .agg(carry.alias("_carry"))
        )
        chunked = skew_join(chunked, chunk_summaries, ["_group", "_chunk"], "left")
        if not by:
            chunked = chunked.repartitionById(boundaries.count + 1, "_chunk")
        carry_col = F.col("_carry")
        is_first, is_last = (
            offset_fn("_chunk").over(chunk_window).isNull()
            for offset_fn in (F.lag, F.lead)
        )
        window_cols = {
            **{
                name: window_cols[name] + F.coalesce(carry_col[name], F.lit(0))
                for name in running
            },
            **{name: F.coalesce(carry_col[name], window_cols[name]) for name in total},
            **{
                name: F.when(is_first, carry_col[name]).otherwise(window_cols[name])
                for name in lag
            },
            **{
                name: F.when(is_last, carry_col[name]).otherwise(window_cols[name])
                for name in lead
            },
        }
    return chunked.withColumns(window_cols).select(*df.columns, *window_cols)


def number_rows_in_blocks(
    rows: MeasuredDataFrame, by: Sequence[str], order: Sequence[str], block_rows: int
) -> DataFrame:
    """Add ``row_no`` within each group, keeping each block of ``block_rows`` rows sorted in a single partition.

    Chunk boundaries are computed from the key columns alone, so the other columns are shuffled only once.
    """
    df = rows.frame
    group_key = F.struct(*by or [F.lit(0).alias("everything")])
    order_key = F.struct(*order)
    chunk_rows = block_rows * math.ceil(_rows_per_chunk(df, rows.rows) / block_rows)
    boundaries = None
    if rows.rows > chunk_rows:
        keys_only = replace(rows, frame=df.select(*dict.fromkeys([*by, *order])))
        numbered = with_window_columns(
            keys_only, by, order, running={"_number": F.lit(1)}
        )
        start_keys = numbered.filter(
            f"_number > 1 AND (_number - 1) % {chunk_rows} = 0"
        ).select(_sort_key(group_key, order_key))
        boundaries = _boundaries_from_keys(start_keys, group_key)
    chunked = _assign_chunks(df, group_key, order_key, boundaries)
    if boundaries:
        chunked = _count_boundaries(
            chunked,
            "_earlier",
            boundaries,
            lambda bound: bound["group"] < F.col("_group"),
        )
        chunked = chunked.withColumn("_chunk", F.expr("_chunk - _earlier")).drop(
            "_earlier"
        )
    # Use enough partitions: hashing several chunks into each would balance poorly and cause straggler tasks.
    partitioned = chunked.repartition(
        max(task_count(df.sparkSession), boundaries.count if boundaries else 0),
        "_group",
        "_chunk",
    )
    row_in_chunk = F.row_number().over(
        Window.partitionBy("_group", "_chunk").orderBy(*order)
    )
    return partitioned.withColumn(
        "row_no", F.col("_chunk").cast("long") * chunk_rows + row_in_chunk
    ).drop("_group", "_chunk")


def exact_medians(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], count: str = "records"
) -> DataFrame:
    """Return the row count and the exact median of each non-null column, per group.

    Spark's ``median`` holds all values of a group in one task's memory; this finds the median by rank instead.
    """
    histogram = (
        df.unpivot(list(by), list(columns), "_column", "_value")
        .groupBy(*by, "_column", "_value")
        .count()
    )
    ranked = with_window_columns(
        materialize_with_metrics(histogram),
        [*by, "_column"],
        ["_value"],
        running={"_up_to": "count"},
        total={"_size": "count"},
    )
    middle_values = ranked.filter(
        "2 * _up_to >= _size AND 2 * (_up_to - count) <= _size"
    )
    medians = (
        F.avg(F.when(F.col("_column") == name, F.col("_value"))).alias(name)
        for name in columns
    )
    return middle_values.groupBy(*by).agg(F.max("_size").alias(count), *medians)


class _ChunkBoundaries(NamedTuple):
    """The boundary count, a predicate for whether a row's group is split, and the sorted boundary keys."""

    count: int
    is_cut: Column
    bounds: Column


def _rows_per_chunk(df: DataFrame, count: int) -> float:
    return max(count / min(4 * task_count(df.sparkSession), MAX_CHUNKS), MIN_CHUNK_ROWS)


def _find_boundaries(
    df: DataFrame, group_key: Column, order_key: Column, count: int
) -> _ChunkBoundaries | None:
    """Return chunk boundaries for the large groups, or None if no group needs splitting.

    Every ``SAMPLES_PER_CHUNK``-th row of a sample becomes a boundary, so there are at most about four
    per task regardless of table size.
    """
    chunk_rows = _rows_per_chunk(df, count)
    if count <= chunk_rows:
        return None
    sample = df.select(_sort_key(group_key, order_key)).sample(
        min(SAMPLES_PER_CHUNK / chunk_rows, 1.0), seed=0
    )
    ranked = sample.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("key.group").orderBy("key.position")),
    )
    return _boundaries_from_keys(
        ranked.filter(F.col("place") % SAMPLES_PER_CHUNK == 0), group_key
    )


def _sort_key(group_key: Column, order_key: Column) -> Column:
    return F.struct(group_key.alias("group"), order_key.alias("position")).alias("key")


def _boundaries_from_keys(
    start_keys: DataFrame, group_key: Column
) -> _ChunkBoundaries | None:
    """Collect a small set of chunk start keys into a literal, so chunk assignment is a pure function of the row."""
    key_rows = (
        start_keys.select(
            F.to_json("key", _LOSSLESS_TIMESTAMP_FORMATS), F.xxhash64("key.group")
        )
        .toDF("json", "group_hash")
        .collect()
    )
    if not key_rows:
        return None

    keys_json = F.lit("[" + ",".join(row.json for row in key_rows) + "]")
    bounds = F.sort_array(
        F.from_json(
            keys_json,
            ArrayType(start_keys.schema["key"].dataType),
            _LOSSLESS_TIMESTAMP_FORMATS,
        )
    )
    return _ChunkBoundaries(
        len(key_rows),
        F.xxhash64(group_key).isin(*{row.group_hash for row in key_rows}),
        bounds,
    )


def _assign_chunks(
    df: DataFrame,
    group_key: Column,
    order_key: Column,
    boundaries: _ChunkBoundaries | None,
) -> DataFrame:
    """Add ``_group`` and ``_chunk``, the number of boundaries at or before the row (0 if its group is not split)."""
    if boundaries is None:
        return df.withColumns({"_group": group_key, "_chunk": F.lit(0)})
    keyed = df.withColumns(
        {"_group": group_key, "_cut_key": _sort_key(group_key, order_key)}
    )
    return _count_boundaries(
        keyed, "_chunk", boundaries, lambda bound: bound <= F.col("_cut_key")
    ).drop("_cut_key")


def _count_boundaries(
    df: DataFrame,
    output_col: str,
    boundaries: _ChunkBoundaries,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Add a column counting the leading boundaries that satisfy ``predicate``, using binary search.

    Each step is a separate projection, since Spark generates code for those but would interpret a loop over an array.
    """
    df = df.withColumns({output_col: F.lit(0), "_is_cut": boundaries.is_cut})
    current_index = F.col(output_col)
    for bit in reversed(range(boundaries.count.bit_length())):
        probe_index = current_index + (1 << bit)
        should_advance = F.col("_is_cut") & predicate(
            F.try_element_at(boundaries.bounds, probe_index)
        )
        df = df.withColumn(
            output_col, F.when(should_advance, probe_index).otherwise(current_index)
        )
    return df.drop("_is_cut")
