"""Persistent cache of geocoding results, so later runs do not pay to geocode the same address again."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.operators.geocoding import (
    SKIPPED_ANSWER,
    is_lookup,
    is_skipped,
    iter_address_batches,
)
from geopadron.operators.resolvers import Provider, Resolver
from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.sources.buckets import BucketedTable
from geopadron.sources.commits import OutputFolder

log = logging.getLogger(__name__)

ANSWERS_TABLE = "answers"

_ANSWER_COLUMN_TYPES = {
    "status": "string",
    "calls": "int",
    "lat": "double",
    "lon": "double",
    "asked_in": "string",
}


@dataclass(frozen=True)
class AnswerStore:
    """Stores the latest status, coordinates, cumulative ``calls`` and run (``asked_in``) per provider and address.

    Each run appends only the answers it requested, and reads return the latest per address. Each provider has
    its own single-writer subfolder, so runs with different providers can execute concurrently.
    """

    folder: OutputFolder

    def read(self, provider: str) -> DataFrame | None:
        """Return all cached answers for a provider, or None if it has never been queried."""
        return self._table(provider).read()

    def look_up(self, addresses: DataFrame, provider: str) -> DataFrame:
        """Add the stored columns to distinct addresses; they are null on a cache miss."""
        cached = self._table(provider).look_up(addresses)
        if cached is None:
            return addresses.withColumns(
                {
                    name: F.lit(None).cast(dtype)
                    for name, dtype in _ANSWER_COLUMN_TYPES.items()
                }
            )
        return cached

    def add(self, answers: DataFrame, provider: str) -> None:
        """Append answers atomically."""
        rows = _cast_to_store_schema(answers, ["address"])
        with self._own_folder(provider).commit() as commit:
            self._table(provider).add(commit, rows)

    def _table(self, provider: str) -> BucketedTable:
        version_order = [F.col("calls"), F.col("status") != "error"]
        return BucketedTable(
            self._own_folder(provider), ANSWERS_TABLE, ["address"], version_order
        )

    def _own_folder(self, provider: str) -> OutputFolder:
        name = f"{re.sub('[^A-Za-z0-9]+', '_', provider)[:40]}-{hashlib.sha256(provider.encode()).hexdigest()[:12]}"
        return OutputFolder(self.folder.spark, f"{self.folder.path}/provider-{name}")


@dataclass(frozen=True)
class CachingResolver:
    """Read-through cache that calls ``resolver`` only for addresses that are new or failed in an earlier run.

    A drop-in replacement for any resolver; it also adds ``asked_in``. Service answers are committed in batches of
    about ``commit_every``, so restarting an interrupted ``run`` under the same name repeats at most one batch.
    If an outage causes addresses to be skipped, no further batch starts; they are reported as errors and stay
    pending. New addresses are processed first, so persistently failing ones cannot starve them.
    """

    resolver: Resolver
    store: AnswerStore
    run: str
    commit_every: int | None = None
    is_lookup = True

    def __call__(self, addresses: DataFrame, provider: Provider) -> DataFrame:
        needs_retry = (F.col("status") == "error") & (F.col("asked_in") != self.run)
        is_pending = F.col("status").isNull() | needs_retry
        cached = materialize_with_metrics(
            self.store.look_up(addresses, provider.name), due=F.count_if(is_pending)
        )
        if not cached.metrics["due"]:
            return cached.frame
        pending = cached.frame.filter(is_pending).select(
            *addresses.columns, F.expr("coalesce(calls, 0) AS asked_before")
        )
        if (answers := self._ask(pending, cached.metrics["due"], provider)) is None:
            answers = self.store.look_up(
                pending.drop("asked_before"), provider.name
            ).fillna(SKIPPED_ANSWER)
        return cached.frame.filter(~is_pending).unionByName(
            _cast_to_store_schema(answers, addresses.columns)
        )

    def _ask(
        self, pending: DataFrame, pending_count: int, provider: Provider
    ) -> DataFrame | None:
        """Resolve and cache pending addresses. If one batch covers them all, return it to avoid a re-read."""
        batch_iterators = (
            iter_address_batches(pending.filter(condition), self.commit_every)
            for condition in ("asked_before = 0", "asked_before > 0")
        )
        for batch in (
            [pending]
            if is_lookup(self.resolver)
            else chain.from_iterable(batch_iterators)
        ):
            answers = materialize_with_metrics(
                self.resolver(batch, provider), unasked=F.count_if(is_skipped())
            )
            if answers.rows > answers.metrics["unasked"]:
                audit_columns = {
                    "calls": F.expr("asked_before + calls"),
                    "asked_in": F.lit(self.run),
                }
                attempted = answers.frame.filter(~is_skipped()).withColumns(
                    audit_columns
                )
                self.store.add(attempted, provider.name)
                if answers.rows - answers.metrics["unasked"] == pending_count:
                    return attempted
            if answers.metrics["unasked"]:
                log.warning(
                    "%s seems to be down; the other addresses wait for the next run",
                    provider.name,
                )
                break
        return None


def _cast_to_store_schema(
    answers: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    return answers.select(
        *passthrough_columns,
        *(F.col(name).cast(dtype) for name, dtype in _ANSWER_COLUMN_TYPES.items()),
    )
