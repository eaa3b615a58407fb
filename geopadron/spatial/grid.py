"""Bounding box joins, implemented as equi-joins on the cells of a hierarchical grid.

Each box is indexed at the level whose cells are about its own size, where it intersects at most nine
cells. A large shape therefore costs no more than a small one, and there is no cell size to tune. A box
is a ``struct<west, south, east, north>`` in degrees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize_with_metrics

# Cells are 4 ** level degrees wide, from about two millimetres to the whole globe: at most 19 levels.
FINEST_LEVEL = -13
# Sorting is fastest with a high-cardinality leading key, so the level goes last.
_CELL = ["_column", "_row", "_level"]


class BoxIndex:
    """Spatial grid index over rows with a ``box`` column. ``by`` lists additional equi-join keys."""

    def __init__(self, boxes: DataFrame, by: Sequence[str] = ()):
        exploded = _explode_to_cells(
            boxes.selectExpr("*", f"{_grid_level_sql('box')} AS _level"), "box"
        )
        self._cells = materialize_with_metrics(exploded, levels=F.collect_set("_level"))
        self._levels = sorted(self._cells.metrics["levels"]) or [0]
        self._keys = [*by, *_CELL]

    def containing(
        self, points: DataFrame, lon: str = "lon", lat: str = "lat"
    ) -> DataFrame:
        """Join each point to every indexed row whose box contains it, boundary included."""
        probes = self._on_levels(points).selectExpr(
            "*", f"{_cell_index_sql(lon)} AS _column", f"{_cell_index_sql(lat)} AS _row"
        )
        contains_point = f"{lon} BETWEEN box.west AND box.east AND {lat} BETWEEN box.south AND box.north"
        return (
            skew_join(probes, self._cells, self._keys)
            .filter(contains_point)
            .drop(*_CELL)
        )

    def meeting(self, queries: DataFrame, box: str, same_level_sql: str) -> DataFrame:
        """Join each query once to every indexed row at a coarser level whose box intersects the query's ``box``.

        Rows at the same grid level are paired only if the predicate ``same_level_sql`` is true.
        """
        probes = self._on_levels(
            queries.selectExpr("*", f"{_grid_level_sql(box)} AS _own")
        ).filter("_level >= _own")
        west = f"greatest({box}.west, box.west)"
        south = f"greatest({box}.south, box.south)"
        # Boxes may share several cells; deduplicate by keeping the cell with their intersection's south-west corner.
        predicate = f"""{west} <= least({box}.east, box.east) AND {south} <= least({box}.north, box.north)
            AND {_cell_index_sql(west)} = _column AND {_cell_index_sql(south)} = _row AND (_level > _own OR {same_level_sql})"""
        candidates = skew_join(
            _explode_to_cells(probes, box), self._cells, self._keys, many_to_many=True
        )
        return candidates.filter(predicate).drop("_own", *_CELL)

    def _on_levels(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(array({', '.join(map(str, self._levels))})) AS _level"
        )


def find_intersecting_pairs(
    boxes: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of intersecting boxes once, as structs ``small`` and ``large``; ``key`` identifies a row."""
    return join_boxes_by_level(boxes, boxes, f"small.{key} < large.{key}", by)


def join_boxes_by_level(
    small: DataFrame, large: DataFrame, same_level_sql: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return structs ``small`` and ``large`` for intersecting boxes where ``large`` is at a coarser grid level.

    Boxes at the same level are paired only if the predicate ``same_level_sql`` is true.
    """
    payload_columns = [
        name for name in large.columns if name != "box" and name not in by
    ]
    index = BoxIndex(
        large.select(*by, "box", F.struct(*payload_columns).alias("large")), by
    )
    probes = small.select(
        *by,
        F.struct(*(name for name in small.columns if name not in by)).alias("small"),
    )
    return index.meeting(probes, "small.box", same_level_sql).selectExpr(
        *by, "small", "struct(large.*, box) AS large"
    )


def _grid_level_sql(box: str) -> str:
    extent = f"least(greatest({box}.east - {box}.west, {box}.north - {box}.south, pow(4, {FINEST_LEVEL})), 720)"
    return f"int(rint(log2({extent}) / 2))"


def _cell_index_sql(coordinate: str) -> str:
    """Build the SQL for a coordinate's cell index, clamping the coordinate to [-360, 360]."""
    cells_per_degree = "shiftleft(1L, 10 - 2 * _level) / 1024D"
    return f"floor(least(greatest({coordinate}, -360), 360) * {cells_per_degree})"


def _explode_to_cells(df: DataFrame, box: str) -> DataFrame:
    columns = f"explode(sequence({_cell_index_sql(f'{box}.west')}, {_cell_index_sql(f'{box}.east')})) AS _column"
    rows = f"explode(sequence({_cell_index_sql(f'{box}.south')}, {_cell_index_sql(f'{box}.north')})) AS _row"
    return df.selectExpr("*", columns).selectExpr("*", rows)
