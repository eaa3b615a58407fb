"""Source row ordering. DataFrames are unordered, so the original order is stored in columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopadron.scaling.lineage import MeasuredDataFrame
from geopadron.scaling.windows import with_window_columns
from geopadron.schema import SOURCE_ORDER


def preview(
    df: DataFrame, num_rows: int = 10, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Return the first rows, numbered in ``line_no``. Each task keeps only its top N, avoiding a full sort."""
    return (
        df.orderBy(*order)
        .limit(num_rows)
        .withColumn("line_no", F.row_number().over(Window.orderBy(*order)))
    )


def restore_order(
    df: DataFrame | MeasuredDataFrame, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Sort for a sink and add a consecutive, 1-based ``line_no``, using one shuffle across many tasks.

    Files written from the result are in ``line_no`` order when read in filename order.
    """
    return with_window_columns(df, [], order, running={"line_no": F.lit(1)})
