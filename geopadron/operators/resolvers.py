"""Resolvers: pluggable geocoding backends that map distinct addresses to coordinates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geopadron.functions.geometry import is_valid_point
from geopadron.operators.calls import (
    CircuitBreakerPolicy,
    ServiceCaller,
    GeocodeFn,
    Provider,
)
from geopadron.operators.gazetteer import MIN_SCORE, match_gazetteer
from geopadron.scaling.joins import size_aware_join
from geopadron.scaling.lineage import MeasuredDataFrame, materialize_with_metrics
from geopadron.scaling.windows import top_rows

MAX_RETRIES = 2
# The cached log covers this multiple of the calls made so far, so later runs rarely need to re-aggregate it.
PREFETCH_CALLS = 16

_ANSWER_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "calls": pa.int32(),
        "lat": pa.float64(),
        "lon": pa.float64(),
    }
)


def list_providers(providers: DataFrame) -> list[Provider]:
    """Collect the providers table, which is small, and return the providers in order of preference."""
    rows = sorted(
        providers.select("preference", "provider", "workers", "delay_seconds").collect()
    )
    return [Provider(*settings) for _, *settings in rows]


def get_provider(providers: DataFrame, name: str) -> Provider:
    """Return the settings of the named provider, or raise ValueError if it is unknown."""
    providers_by_name = {
        provider.name: provider for provider in list_providers(providers)
    }
    if name not in providers_by_name:
        raise ValueError(
            f"unknown provider {name!r}; choose one of: {', '.join(providers_by_name)}"
        )
    return providers_by_name[name]


class Resolver(Protocol):
    """Adds status, calls, lat and lon to a DataFrame with a unique ``address`` column, preserving its rows.

    ``status`` is found, miss or error, and the coordinates are null unless it is found. Jobs persist results
    incrementally, unless the resolver sets ``is_lookup`` to true to indicate that it is free to rerun.
    The input may have an ``asked_before`` column, the number of calls that earlier runs made for an address.
    """

    def __call__(self, addresses: DataFrame, provider: Provider) -> DataFrame: ...


def reply_status() -> Column:
    """Classify a logged reply as found, miss (including invalid coordinates) or error."""
    is_found = F.expr("outcome = 'found'") & is_valid_point()
    return F.when(is_found, "found").otherwise(
        F.expr("if(outcome IN ('found', 'not_found'), 'miss', 'error')")
    )


@dataclass(frozen=True)
class LogResolver:
    """Replays a call log as a join: the n-th call for an address gets its n-th logged reply.

    Once the replies for an address are exhausted, it counts as not found. If ``timed``, a reply that exceeded
    the provider's timeout is a failure regardless of its outcome. With ``reused``, e.g. in streaming, a provider's
    log is aggregated once and the results are cached for later lookups.
    """

    replies: DataFrame
    retries: int = MAX_RETRIES
    reused: bool = False
    timed: bool = False
    _reduced: dict[Provider, tuple[int, MeasuredDataFrame]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    is_lookup = True

    def __call__(self, addresses: DataFrame, provider: Provider) -> DataFrame:
        max_attempts = self.retries + 1
        prior_calls_sql = "0"
        max_prior_calls = 0
        if "asked_before" in addresses.columns:
            prior_calls_sql = "asked_before"
            max_prior_calls = addresses.agg(F.max("asked_before")).first()[0] or 0
        if self.reused:
            cached = self._kept(
                provider,
                max_prior_calls + max_attempts,
                PREFETCH_CALLS if prior_calls_sql != "0" else 1,
            )
            joined = size_aware_join(
                addresses.withColumn("_asked", F.lower("address")),
                cached,
                "_asked",
                "left",
                unique=True,
            )
        else:
            results = self._answers(provider, max_prior_calls + max_attempts)
            joined = addresses.join(results, F.expr("lower(address) = _asked"), "left")
        # All prior calls failed, so retries stop at the first non-error reply or once the log is exhausted.
        required_calls_sql = (
            f"greatest(coalesce(_final.calls, _logged + 1, 1) - {prior_calls_sql}, 1)"
        )
        status_sql = f"if({required_calls_sql} > {max_attempts}, 'error', coalesce(_final.status, 'miss'))"
        return joined.selectExpr(
            *addresses.columns,
            f"{status_sql} AS status",
            f"least({required_calls_sql}, {max_attempts}) AS calls",
            *(
                f"if({status_sql} = 'found', _final.{axis}, NULL) AS {axis}"
                for axis in ("lat", "lon")
            ),
        )

    def _kept(
        self, provider: Provider, min_calls: int, prefetch_factor: int
    ) -> MeasuredDataFrame:
        """Return cached results covering at least ``min_calls``. Replies past an address's call limit have no effect."""
        if provider not in self._reduced or self._reduced[provider][0] < min_calls:
            self._reduced[provider] = (
                min_calls * prefetch_factor,
                materialize_with_metrics(
                    self._answers(provider, min_calls * prefetch_factor)
                ),
            )
        return self._reduced[provider][1]

    def _answers(self, provider: Provider, max_calls: int) -> DataFrame:
        status = reply_status()
        if self.timed:
            status = F.when(
                F.col("latency_ms") > 1_000 * provider.timeout_seconds, "error"
            ).otherwise(status)
        replies = self.replies.filter(F.col("provider") == provider.name).withColumn(
            "status", status
        )
        deduplicated = replies.select(
            "query_text", "requested_at", "reply_id", "status", "lat", "lon"
        ).distinct()
        attempts = top_rows(
            deduplicated,
            ["query_text"],
            ["requested_at", "reply_id"],
            max_calls,
            "calls",
        )
        return attempts.groupBy(F.col("query_text").alias("_asked")).agg(
            F.expr(
                "min(struct(calls, status, lat, lon)) FILTER (WHERE status != 'error') AS _final"
            ),
            F.expr("max(calls) AS _logged"),
        )


@dataclass(frozen=True)
class GazetteerResolver:
    """Looks up addresses in a gazetteer, without any service calls. For many batches, use a ``GazetteerIndex``."""

    gazetteer: DataFrame
    min_score: float | None = MIN_SCORE
    is_lookup = True

    def __call__(self, addresses: DataFrame, provider: Provider) -> DataFrame:
        return matches_to_answers(
            match_gazetteer(addresses, self.gazetteer, self.min_score),
            addresses.columns,
        )


def matches_to_answers(matches: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Convert gazetteer matches to the resolver output schema, with ``input_columns`` first."""
    return matches.selectExpr(
        *input_columns,
        "if(status = 'miss', 'miss', 'found') AS status",
        "0 AS calls",
        "lat",
        "lon",
    )


@dataclass(frozen=True)
class ServiceResolver:
    """Calls a live geocoding service from the executors, within the provider's rate and concurrency limits.

    ``connect`` returns a function that maps an address to (lat, lon), or to None if it is not found.
    A call fails if that function raises, crashes its process or exceeds the provider's timeout, which for the
    first call includes connection time. Each task connects once and reconnects after a crash or a timeout.
    """

    connect: Callable[[Provider], GeocodeFn]
    retries: int = MAX_RETRIES
    breaker: CircuitBreakerPolicy = CircuitBreakerPolicy()

    def __call__(self, addresses: DataFrame, provider: Provider) -> DataFrame:
        def geocode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            worker_id = TaskContext.get().partitionId()
            with closing(
                ServiceCaller(
                    self.connect, provider, worker_id, self.retries, self.breaker
                )
            ) as caller:
                for batch in batches:
                    results = list(map(caller.answer, batch["address"].to_pylist()))
                    columns = [
                        *batch.columns,
                        *pa.RecordBatch.from_pylist(results, _ANSWER_SCHEMA).columns,
                    ]
                    yield pa.record_batch(
                        columns, schema=pa.schema([*batch.schema, *_ANSWER_SCHEMA])
                    )

        result_schema = StructType.fromDDL(
            "status string, calls int, lat double, lon double"
        )
        partitioned = addresses.repartition(provider.workers, "address")
        return partitioned.mapInArrow(
            geocode_partition, StructType([*addresses.schema, *result_schema])
        )
