"""Incremental georeferencing of a growing registry, reusing cached provider responses across runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from geopadron.jobs.registry import (
    REGISTRY_TABLE,
    RegistryRun,
    process_registry,
    report_coverage,
    write_records,
)
from geopadron.operators.answers import AnswerStore, CachingResolver
from geopadron.operators.calls import DEFAULT_PROVIDER, TIMEOUT_SECONDS
from geopadron.operators.geocoding import Locator
from geopadron.operators.resolvers import Resolver, get_provider
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.sources.commits import OutputFolder
from geopadron.spatial.zones import ZoneIndex

HISTORY_COLUMNS = ("status", "calls", "asked_in")


def refresh_job(
    registry: DataFrame,
    resolver: Resolver,
    providers: DataFrame,
    zones: DataFrame | ZoneIndex,
    answers: AnswerStore,
    output: str | None = None,
    *,
    provider: str = DEFAULT_PROVIDER,
    timeout_seconds: float = TIMEOUT_SECONDS,
    run: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RegistryRun:
    """Clean and georeference the registry, then write it and its coverage atomically.

    The provider must be listed in ``providers`` and is only queried for addresses not cached in ``answers`` as found
    or missed. Requests time out after ``timeout_seconds``. Each record also gets its address's status, its request
    count across all runs and the name of the last ``run`` that requested it. An interrupted run resumes from the
    cached responses when restarted. Runs over the same zone layer can share its ``ZoneIndex``.
    """
    provider_config = replace(
        get_provider(providers, provider), timeout_seconds=timeout_seconds
    )
    store = OutputFolder.at(registry.sparkSession, output, REGISTRY_TABLE)
    locator = Locator(
        CachingResolver(resolver, answers, run or get_next_run_name(store)),
        zones,
        provider_config,
    )
    records = process_registry(registry, rules, locator, HISTORY_COLUMNS)
    with store.commit(run or "run") as commit:
        stored = write_records(records, commit)
        return RegistryRun(stored, report_coverage(stored, commit))


def get_next_run_name(store: OutputFolder) -> str:
    """Return a run name that stays stable until a run commits to this folder."""
    return f"{store.path}/{store.next_number():08d}"
