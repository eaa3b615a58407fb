"""Tests for geocoding timeouts, outages and the response cache, using synthetic addresses and fake services."""

import os
import re
import time
from contextlib import closing
from datetime import datetime, timedelta

import pytest

from geopadron import cli
from geopadron.jobs.recovery import recovery_job
from geopadron.jobs.refresh import refresh_job
from geopadron.jobs.registry import Coverage, process_registry
from geopadron.operators.answers import AnswerStore, CachingResolver
from geopadron.operators.calls import CircuitBreakerPolicy, ServiceCaller, Provider
from geopadron.operators.geocoding import Locator, resolve_resumably
from geopadron.operators.resolvers import LogResolver, ServiceResolver
from geopadron.sources.commits import OutputFolder
from tests.support import (
    GAZETTEER,
    PROVIDERS,
    REPLIES,
    frame,
    make_zones_df,
    rectangle,
    make_registry_df,
    collect_sorted_rows,
)

FOUND = {"status": "found", "calls": 1, "lat": 1.0, "lon": 1.0}
BEHAVIOURS = {
    "sleeps": lambda: time.sleep(3_600),
    "spins in C": lambda: re.match("(a+)+b", "a" * 99),
    "crashes": lambda: os._exit(1),
    "raises": lambda: 1 / 0,
    "babbles": lambda: "north",
    "answers": lambda: (1, 1),
}


def make_caller(breaker_policy=CircuitBreakerPolicy(), timeout=1.0):
    def connect(provider):
        return lambda address: BEHAVIOURS[address]()

    return closing(
        ServiceCaller(connect, Provider(timeout_seconds=timeout), 0, 1, breaker_policy)
    )


def make_recording_service(folder, breaker_policy=CircuitBreakerPolicy()):
    """Create a fake service that logs each call in `folder` and hangs or fails based on marker files there."""

    def connect(provider):
        def geocode(address):
            with open(folder / "calls", "a") as call_log:
                print(address.split(",")[0], file=call_log)
            if (folder / f"hangs {address.split(',')[0]}").exists():
                time.sleep(3_600)
            return (
                1 / 0
                if (folder / "down").exists()
                else None if address.startswith("NADA") else (1.0, 1.0)
            )

        return geocode

    return ServiceResolver(connect, breaker=breaker_policy)


def calls_since(folder):
    calls = sorted((folder / "calls").read_text().splitlines())
    (folder / "calls").write_text("")
    return calls


@pytest.fixture
def answers(spark, tmp_path):
    return AnswerStore(OutputFolder(spark, f"{tmp_path}/answers"))


@pytest.fixture
def providers(spark):
    return frame(spark, [("alfa", 1, 2, 0.0), ("bravo", 2, 1, 0.0)], PROVIDERS)


@pytest.fixture
def zones(spark):
    return make_zones_df(spark, [[[rectangle(0, 0, 9, 9)]]])


@pytest.mark.parametrize("address", list(BEHAVIOURS)[:-1])
def test_failed_call_returns_error_and_next_call_succeeds(address):
    with make_caller() as caller:
        start_time = time.monotonic()
        assert caller.answer(address) == {"status": "error", "calls": 2}
        assert caller.answer("answers") == FOUND and time.monotonic() - start_time < 10


def test_circuit_breaker_closes_on_success_and_stays_open_after_max_trials():
    with make_caller(
        CircuitBreakerPolicy(errors=2, pause_seconds=0.05, trials=2), timeout=10
    ) as caller:
        start_time = time.monotonic()
        addresses = [*["raises"] * 3, "answers", *["raises"] * 5, "answers"]
        assert [caller.answer(address)["calls"] for address in addresses] == [
            2,
            2,
            1,
            1,
            2,
            2,
            1,
            1,
            0,
            0,
        ]
        assert time.monotonic() - start_time > 2 * (0.05 + 0.1)


def test_refresh_requests_and_stores_only_new_or_failed_addresses(
    spark, answers, providers, zones, tmp_path
):
    def run_refresh(*streets):
        registry_df = make_registry_df(spark, [{"calle": street} for street in streets])
        service = make_recording_service(tmp_path)
        return refresh_job(
            registry_df,
            service,
            providers,
            zones,
            answers,
            f"{tmp_path}/out",
            timeout_seconds=3,
        )

    (tmp_path / "hangs OLMO").touch()
    first_run = run_refresh("Pino", "Pino", "Nada", "Olmo")
    assert (calls_since(tmp_path), first_run.coverage) == (
        ["NADA", *["OLMO"] * 3, "PINO"],
        Coverage(4, 2, 2),
    )

    (tmp_path / "hangs OLMO").unlink()
    existing_files = set(tmp_path.glob("answers/**/*.parquet"))
    second_run = run_refresh("Pino", "Nada", "Olmo", "Roble")
    assert (calls_since(tmp_path), second_run.coverage) == (
        ["OLMO", "ROBLE"],
        Coverage(4, 3, 3),
    )
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.glob("answers/**/*.parquet")) - existing_files)
        ).count()
        == 2
    )
    assert collect_sorted_rows(
        second_run.records.selectExpr("calle", "status", "calls", "right(asked_in, 1)")
    ) == [
        ("NADA", "miss", 1, "1"),
        ("OLMO", "found", 4, "2"),
        ("PINO", "found", 1, "1"),
        ("ROBLE", "found", 1, "2"),
    ]
    assert (answers.read("alfa").count(), answers.read("bravo")) == (4, None)


def test_unknown_provider_fails_fast(answers, providers, tmp_path):
    with pytest.raises(ValueError, match="unknown provider"):
        refresh_job(
            None, None, providers, None, answers, f"{tmp_path}/out", provider="omega"
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("lasting", [True, False])
def test_addresses_skipped_during_outage_are_resolved_on_resume(
    spark, answers, tmp_path, lasting
):
    addresses_df = frame(
        spark, [(f"CASA {number}",) for number in range(40)], "address string"
    )
    service = make_recording_service(
        tmp_path, CircuitBreakerPolicy(errors=2, pause_seconds=0, trials=1)
    )

    def resolve_and_count():
        if lasting:
            resolved_df = CachingResolver(
                service, answers, "same run", commit_every=20
            )(addresses_df, Provider())
        else:
            resolved_df = resolve_resumably(
                addresses_df, service, Provider(), answers.folder, commit_every=20
            )
        return collect_sorted_rows(resolved_df.groupBy("status", "calls").count())

    (tmp_path / "down").touch()
    assert (
        resolve_and_count() == [("error", 0, 37), ("error", 1, 1), ("error", 3, 2)]
        and len(calls_since(tmp_path)) == 7
    )
    (tmp_path / "down").unlink()
    assert (
        resolve_and_count() == [("error", 1, 1), ("error", 3, 2), ("found", 1, 37)]
        and len(calls_since(tmp_path)) == 37
    )


def test_replay_counts_calls_across_runs_and_enforces_timeout(spark, answers):
    latencies = {
        "late": [10_001] * 4 + [10_000],
        "untimed": [None],
        "always late": [10**5] * 7,
    }
    latencies["runs out"] = [10**5] * 3
    replies = [
        (
            hash((address, attempt)),
            "alfa",
            address,
            datetime(2024, 1, 1) + timedelta(attempt),
            "found",
            float(attempt),
            0.0,
            latency,
        )
        for address, address_latencies in latencies.items()
        for attempt, latency in enumerate(address_latencies)
    ]
    log_resolver = LogResolver(frame(spark, replies, REPLIES), timed=True)
    addresses = list(zip(latencies))
    for run_id in "ab":
        resolved_df = CachingResolver(log_resolver, answers, run_id)(
            frame(spark, addresses, "address string"), Provider()
        )
    assert collect_sorted_rows(resolved_df.drop("lon")) == [
        ("always late", "error", 6, None, "b"),
        ("late", "found", 5, 4.0, "b"),
        ("runs out", "miss", 4, None, "b"),
        ("untimed", "found", 1, 0.0, "a"),
    ]


def test_recovery_uses_first_point_within_an_electoral_section(
    spark, providers, zones, tmp_path
):
    house_numbers = {
        "Pino": "1",
        "Olmo": "2",
        "Roble": "3",
        "Sauce": "15",
        "Cedro": "4",
        "Lejos": "5",
        "": "",
    }
    postal_codes = {"Lejos": "76999", "": ""}
    rows = [
        {
            "calle": street,
            "numext": number,
            "codigopostal": postal_codes.get(street, "76900"),
        }
        for street, number in house_numbers.items()
    ]
    points = [
        ("alfa", "pino, 1, 76900", 1.0),
        ("alfa", "olmo, 2, 76900", 50.0),
        ("alfa", "lejos, 5, 76999", 50.0),
    ]
    points += [("bravo", "roble, 3, 76900", 2.0)]
    replies = [
        (provider, f"{address}, corregidora, queretaro", lat)
        for provider, address, lat in points
    ]
    replies += [("bravo", "corregidora, queretaro", 1.0)]
    replies = [
        (n, *request, datetime(2024, 1, 1), "found", lat, 1.0)
        for n, (*request, lat) in enumerate(replies)
    ]
    entries = [
        (1, "Olmo 2 76900 Corregidora Queretaro", 3.0, 1.0),
        *(
            (number, "x", number / 5, 1.0, "Sauce", str(number), None, "76900")
            for number in (10, 30)
        ),
        (2, "y", 7.0, 1.0, "Cedro", "90", None, "76900"),
    ]
    log_resolver = LogResolver(frame(spark, replies, REPLIES))
    requested_streets = set()

    def spy_resolver(addresses, provider):
        requested_streets.update(
            row.address.split(",")[0] for row in addresses.collect()
        )
        return log_resolver(addresses, provider)

    located_df = process_registry(
        make_registry_df(spark, rows), locator=Locator(log_resolver, zones)
    ).checkpoint()
    run = recovery_job(
        located_df,
        spy_resolver,
        providers,
        frame(spark, entries, GAZETTEER),
        zones,
        str(tmp_path),
    )
    assert collect_sorted_rows(
        run.records.select("calle", "placed_by", "latitud", "seccion_electoral")
    ) == [
        ("", "none", None, None),
        ("CEDRO", "street", 7.0, "1"),
        ("LEJOS", "none", 50.0, None),
        ("OLMO", "gazetteer", 3.0, "1"),
        ("PINO", "main_job", 1.0, "1"),
        ("ROBLE", "provider", 2.0, "1"),
        ("SAUCE", "interpolated", 3.0, "1"),
    ]
    assert requested_streets == {"CEDRO", "LEJOS", "OLMO", "ROBLE", "SAUCE"}
    assert (run.before, run.after) == (Coverage(7, 3, 1), Coverage(7, 6, 5))


def test_cli_runs_refresh_then_recover(spark, small_dir, tmp_path):
    tables = {
        "--zones": "zones",
        "--providers": "providers",
        "--replies": "geocoder_replies",
    }
    options = [
        f"{option}={small_dir}/{table}.parquet" for option, table in tables.items()
    ]
    cli.main(
        [
            "refresh",
            f"{small_dir}/registry.parquet",
            f"{tmp_path}/a",
            f"--answers={tmp_path}/answers",
            *options,
        ]
    )
    cli.main(
        [
            "recover",
            f"{tmp_path}/a",
            f"{tmp_path}/b",
            f"--gazetteer={small_dir}/gazetteer.parquet",
            *options,
        ]
    )
    refreshed, recovered = (OutputFolder(spark, f"{tmp_path}/{name}") for name in "ab")
    assert (
        recovered.read("coverage_before").first() == refreshed.read("coverage").first()
    )
    assert (
        recovered.read("coverage").first().with_zone
        > refreshed.read("coverage").first().with_zone
    )
