"""Geocoding and section assignment for whole tables: process each distinct address once, then join back."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.text import is_blank
from geopadron.operators.resolvers import Provider, Resolver
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import (
    evaluated_once,
    materialize,
    materialize_with_metrics,
)
from geopadron.schema import ADDRESS, quoted, require_columns
from geopadron.session import run_concurrently, new_temp_path
from geopadron.sources.commits import OutputFolder
from geopadron.spatial.zones import LAYER_COLUMNS, ZoneIndex

RESOLVED_TABLE = "resolved"
ADDRESSES_PER_COMMIT = 10_000
SKIPPED_ANSWER = {"status": "error", "calls": 0}

_COORDINATE_COLUMNS = {"latitud": "lat", "longitud": "lon"}


def filter_non_blank(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is neither null nor all whitespace."""
    return evaluated_once(df).filter(~is_blank(column))


def distinct_addresses(df: DataFrame, address_column: str = ADDRESS) -> DataFrame:
    """Return (address, records) for each distinct non-blank address, compared exactly."""
    addresses = filter_non_blank(
        df.select(F.col(quoted(address_column)).alias("address")), "address"
    )
    return addresses.groupBy("address").agg(F.count("*").alias("records"))


def attach_coordinates(
    df: DataFrame,
    resolved: DataFrame,
    address_column: str = ADDRESS,
    columns: Mapping[str, str] = _COORDINATE_COLUMNS,
) -> DataFrame:
    """Left-join geocoding results by address; ``columns`` maps output names to columns of ``resolved``.

    ``resolved`` must have one row per ``address``. Existing columns are overwritten in place. If ``resolved`` has
    a ``records`` count, it is used to detect hot keys without scanning ``df`` again.
    """
    count_columns = [name for name in resolved.columns if name == "records"]
    results = materialize_with_metrics(
        resolved.select("address", F.struct(*columns.values(), *count_columns)).toDF(
            "_address", "_answer"
        )
    )
    key_counts = (
        results.frame.select("_address", "_answer.records") if count_columns else None
    )
    keyed = df.withColumn("_address", F.col(quoted(address_column)))
    joined = skew_join(keyed, results, "_address", "left", key_counts, unique=True)
    enriched = joined.withColumns(
        {name: F.col("_answer")[source] for name, source in columns.items()}
    )
    return enriched.drop("_address", "_answer")


@dataclass(frozen=True)
class Locator:
    """Geocodes addresses with a resolver and, given a zone layer, assigns their electoral sections.

    If an ``answers`` folder is set, service results are persisted incrementally and never requested again.
    """

    resolver: Resolver
    zones: DataFrame | ZoneIndex | None = None
    provider: Provider = field(default_factory=Provider)
    answers: OutputFolder | None = None

    def __post_init__(self) -> None:
        if isinstance(self.zones, DataFrame):
            require_columns(self.zones.columns, LAYER_COLUMNS, "the zone layer")

    @cached_property
    def index(self) -> ZoneIndex:
        """The spatial index of the zone layer, built on first use."""
        return (
            self.zones
            if isinstance(self.zones, ZoneIndex)
            else ZoneIndex.of(self.zones)
        )

    def resolve(self, addresses: DataFrame) -> DataFrame:
        """Add status, calls, lat and lon to distinct addresses. Reading the result makes no new calls."""
        if self.answers is None or is_lookup(self.resolver):
            return materialize(self.resolver(addresses, self.provider))
        requested = materialize(addresses)
        return materialize(
            requested.join(
                resolve_resumably(
                    requested, self.resolver, self.provider, self.answers
                ),
                "address",
            )
        )

    def locate(self, addresses: DataFrame) -> DataFrame:
        """Resolve distinct addresses and, given a zone layer, add zone_pos and seccion_electoral."""
        if self.zones is None:
            return self.resolve(addresses)
        resolved, index = run_concurrently(
            addresses.sparkSession, lambda: self.resolve(addresses), lambda: self.index
        )
        return index.place(resolved, ["address"])

    def georeference(
        self, df: DataFrame, address_column: str = ADDRESS, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Add latitud, longitud, seccion_electoral (given a zone layer) and the ``extra`` columns from ``locate``.

        No rows are dropped or duplicated, and identical addresses get identical results.
        """
        return self.attach(
            df,
            self.locate(distinct_addresses(df, address_column)),
            address_column,
            extra,
        )

    def attach(
        self,
        df: DataFrame,
        located: DataFrame,
        address_column: str = ADDRESS,
        extra: Sequence[str] = (),
    ) -> DataFrame:
        """Join the result of ``locate`` back to ``df`` by address."""
        passthrough = extra if self.zones is None else ("seccion_electoral", *extra)
        return attach_coordinates(
            df,
            located,
            address_column,
            {**_COORDINATE_COLUMNS, **dict(zip(passthrough, passthrough))},
        )


def resolve_resumably(
    addresses: DataFrame,
    resolver: Resolver,
    provider: Provider,
    store: OutputFolder,
    commit_every: int | None = None,
) -> DataFrame:
    """Resolve the addresses with no result in ``store`` for this provider, and return results for all addresses.

    Service results are committed in batches of about ``commit_every`` addresses (default ``ADDRESSES_PER_COMMIT``),
    so an interrupted run loses at most one batch of calls. Once an outage causes addresses to be skipped, no further
    batch is started; all remaining addresses are returned as errors with zero calls and are picked up on a rerun.
    """

    def read_stored() -> DataFrame:
        is_reusable = (F.col("provider") == provider.name) & ~is_skipped()
        return store.read_all(RESOLVED_TABLE).filter(is_reusable).drop("provider")

    requested = addresses.select("address")
    is_first_run = store.newest() is None
    pending = (
        requested
        if is_first_run
        else requested.join(read_stored(), "address", "left_anti")
    )
    for batch in (
        [pending]
        if is_lookup(resolver)
        else iter_address_batches(pending, commit_every)
    ):
        committed = store.publish(
            RESOLVED_TABLE,
            resolver(batch, provider).withColumn("provider", F.lit(provider.name)),
        )
        if not committed.filter(is_skipped()).isEmpty():
            return requested.join(read_stored(), "address", "left").fillna(
                SKIPPED_ANSWER
            )
    return (
        read_stored()
        if is_first_run
        else read_stored().join(requested, "address", "left_semi")
    )


def resolve_in_cascade(
    addresses: DataFrame, resolver: Resolver, providers: Sequence[Provider]
) -> DataFrame:
    """Return (address, status, provider, calls, lat, lon), trying each provider only on still unresolved addresses."""
    pending = addresses.selectExpr("address", "0 AS earlier_calls", "false AS failed")
    resolved_dfs = []
    for provider in providers:
        results = materialize(resolver(pending, provider)).withColumn(
            "calls", F.expr("earlier_calls + calls")
        )
        found = results.filter("status = 'found'").withColumn(
            "provider", F.lit(provider.name)
        )
        resolved_dfs.append(
            found.select("address", "status", "provider", "calls", "lat", "lon")
        )
        pending = results.filter("status != 'found'").selectExpr(
            "address", "calls AS earlier_calls", "failed OR status = 'error' AS failed"
        )
    unresolved = pending.selectExpr(
        "address",
        "if(failed, 'error', 'miss') AS status",
        "string(NULL) AS provider",
        "earlier_calls AS calls",
        "double(NULL) AS lat",
        "double(NULL) AS lon",
    )
    return reduce(DataFrame.unionByName, resolved_dfs, unresolved)


def is_skipped() -> Column:
    """Return a predicate for addresses that were skipped without a call because of an outage."""
    return F.expr("status = 'error' AND calls = 0")


def is_lookup(resolver: Resolver) -> bool:
    """Return whether a resolver is free to rerun, so its results need not be persisted incrementally."""
    return getattr(resolver, "is_lookup", False)


def iter_address_batches(
    addresses: DataFrame, batch_size: int | None = None
) -> Iterator[DataFrame]:
    """Yield batches of about ``batch_size`` addresses, partitioned on disk once so each reads only its own file."""
    spark = addresses.sparkSession
    measured = materialize_with_metrics(addresses)
    batch_size = batch_size or ADDRESSES_PER_COMMIT
    if measured.rows <= batch_size:
        yield measured.frame
        return
    batched = measured.frame.withColumn(
        "portion",
        F.pmod(F.xxhash64("address"), F.lit(math.ceil(measured.rows / batch_size))),
    )
    staging_path = new_temp_path(spark, "pending")
    batched.repartition("portion").write.partitionBy("portion").parquet(staging_path)
    for (batch_id,) in batched.select("portion").distinct().toLocalIterator():
        yield spark.read.schema(addresses.schema).parquet(
            f"{staging_path}/portion={batch_id}"
        )
