"""Inputs shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.operators.geocoding import Locator, distinct_addresses
from geopadron.operators.resolvers import LogResolver
from geopadron.rules import BARE_ADDRESS
from geopadron.scaling.lineage import materialize, ensure_parallelism
from geopadron.schema import ADDRESS
from geopadron.sources.tables import read_registry, read_table
from geopadron.spatial.reprojection import reproject_zones


def build_address_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (address, records) for each distinct canonical address in the registry."""
    return distinct_addresses(
        select_cleaned_columns(read_registry(spark, data_dir), ADDRESS)
    )


def build_log_resolver(
    spark: SparkSession, data_dir: str, reused: bool = False
) -> LogResolver:
    """Build a resolver that replays the call log in ``data_dir``."""
    return LogResolver(read_table(spark, data_dir, "geocoder_replies"), reused=reused)


def build_log_locator(
    spark: SparkSession, data_dir: str, reused: bool = False
) -> Locator:
    """Build a locator from the default provider's logged responses and the current section layer."""
    return Locator(
        build_log_resolver(spark, data_dir, reused),
        read_table(spark, data_dir, "zones"),
    )


def load_cleaned_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load and checkpoint the address and the given cleaned columns for every record."""
    return materialize(
        select_cleaned_columns(read_registry(spark, data_dir), *columns, ADDRESS)
    )


def georeferenced_counts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return georeferenced ``records`` counts by address and the given cleaned columns, with status and zone_pos."""
    grouped = select_cleaned_columns(
        read_registry(spark, data_dir), *columns, ADDRESS
    ).groupBy(*columns, ADDRESS)
    counts = materialize(grouped.agg(F.count("*").alias("records")))
    return build_log_locator(spark, data_dir).georeference(
        counts, extra=("status", "zone_pos")
    )


def exclude_bare_address(df: DataFrame, address_col: str = "address") -> DataFrame:
    """Filter out the town-only address, whose coordinates do not represent an actual residence."""
    return df.filter(F.col(address_col) != BARE_ADDRESS)


def load_previous_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous section layer in degrees, keyed by zone_pos, dropping geometries with an unsupported CRS."""
    reprojected = reproject_zones(
        ensure_parallelism(read_table(spark, data_dir, "former_zones"), "former_pos")
    ).filter("supported")
    return materialize(
        reprojected.selectExpr("former_pos AS zone_pos", "zone_id", "geometry")
    )
