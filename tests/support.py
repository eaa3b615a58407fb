"""Shared test data builders and assertions. All names, ids and contact details in the tests are synthetic."""

import math
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geopadron.functions.geometry import GEOMETRY_TYPE
from geopadron.schema import RAW_COLUMNS

REGISTRY = (
    "record_id bigint, source_file string, source_row bigint, uploaded_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in RAW_COLUMNS)
)
GAZETTEER = """gaz_id bigint, address string, lat double, lon double,
               street string, house_number string, neighbourhood string, postal_code string"""
REPLIES = """reply_id bigint, provider string, query_text string, requested_at timestamp_ntz,
             outcome string, lat double, lon double, latency_ms int"""
PROVIDERS = "provider string, preference int, workers int, delay_seconds double"
ZONES = f"zone_pos bigint, zone_id string, geometry {GEOMETRY_TYPE}"


def arrow_table(rows, ddl):
    """Build an Arrow table from dicts or tuples. Missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, rows, ddl):
    return spark.createDataFrame(arrow_table(rows, ddl), ddl)


def make_registry_rows(records):
    """Build raw registry rows with default source metadata and record ids starting at 1."""
    source_metadata = {"source_file": "a.xlsx", "uploaded_at": datetime(2024, 6, 1)}
    return [
        {"record_id": record_id, "source_row": record_id + 1, **source_metadata, **row}
        for record_id, row in enumerate(records, 1)
    ]


def make_registry_df(spark, records):
    return frame(spark, make_registry_rows(records), REGISTRY)


def make_zones_df(spark, shapes):
    """Build a zones DataFrame in which the n-th shape has position n and id 'n', starting at 1."""
    return frame(
        spark,
        [(zone_pos, str(zone_pos), shape) for zone_pos, shape in enumerate(shapes, 1)],
        ZONES,
    )


def rectangle(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def collect_sorted_rows(table):
    """Collect the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    arrow = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow.columns)))


def sort_rows(rows):
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, type(value).__name__, value) for value in floats_last]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that a table matches the expected tuples, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = collect_sorted_rows(actual), sort_rows(expected)

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, (int, float)):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
        return left == right

    mismatches = [
        pair
        for pair in zip(actual, expected)
        if len(pair[0]) != len(pair[1]) or not all(map(values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def run_duckdb(data_dir, sql):
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def great_circle_distance(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def shuffle_meter(spark):
    """Measure the shuffle files written to local disk within the block. Their total size is in ``bytes`` on exit."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in disk_manager.localDirs()
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    meter = SimpleNamespace(bytes=0)
    yield meter
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            meter.bytes += path.stat().st_size


def incompressible_text_sql(length):
    """Return a SQL expression for a string of about ``length`` characters, unique per ``id`` and incompressible in a shuffle."""
    return f"array_join(transform(sequence(1, {length // 64}), n -> sha2(concat(id, ':', n), 256)), '')"
