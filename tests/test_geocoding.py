"""Tests for resolvers, resumable geocoding, provider fallback and coordinate joins. All addresses are synthetic."""

import time
from datetime import datetime, timedelta

import pytest

from geopadron.operators.geocoding import (
    Locator,
    attach_coordinates,
    resolve_in_cascade,
    resolve_resumably,
)
from geopadron.operators.resolvers import (
    LogResolver,
    Provider,
    ServiceResolver,
    get_provider,
)
from geopadron.sources.commits import OutputFolder
from tests.support import (
    PROVIDERS,
    REPLIES,
    frame,
    make_zones_df,
    rectangle,
    collect_sorted_rows,
)

HERE, NOWHERE = (20.5, -100.5), (None, None)

# Address -> (mock responses in call order, expected (status, calls, lat, lon)).
SCRIPTS = {
    "AT ONCE": ([HERE, None], ("found", 1, *HERE)),
    "THIRD TIME": (["timeout", "timeout", HERE], ("found", 3, *HERE)),
    "TOO LATE": (["timeout", "timeout", "unavailable", HERE], ("error", 3, *NOWHERE)),
    "UNKNOWN": ([None, HERE], ("miss", 1, *NOWHERE)),
    "OFF THE GLOBE": ([(120.0, 0.0), HERE], ("miss", 1, *NOWHERE)),
    "NOT A NUMBER": (["timeout", (float("nan"), 0.0)], ("miss", 2, *NOWHERE)),
    "RUNS OUT": (["timeout"], ("miss", 2, *NOWHERE)),
    "NEVER ASKED": ([], ("miss", 1, *NOWHERE)),
}
EXPECTED_OUTCOMES = sorted(
    (address, *outcome) for address, (_, outcome) in SCRIPTS.items()
)


def make_call_log_df(spark, responses_by_provider):
    rows = []
    for provider, responses_by_address in responses_by_provider.items():
        for address, responses in responses_by_address.items():
            for attempt, response in enumerate(responses):
                outcome = (
                    ("found", *response)
                    if isinstance(response, tuple)
                    else (response or "not_found",)
                )
                rows.append(
                    (
                        -len(rows),
                        provider,
                        address.lower(),
                        datetime(2024, 1, 1) + timedelta(attempt),
                        *outcome,
                    )
                )
    return frame(spark, rows * 2, REPLIES)


@pytest.fixture
def addresses(spark):
    return frame(spark, [(address,) for address in SCRIPTS], "address string")


@pytest.fixture
def replay(spark):
    primary_responses = {
        address: responses for address, (responses, _) in SCRIPTS.items()
    }
    fallback_responses = dict.fromkeys(["AT ONCE", "RUNS OUT"], [(1.0, 2.0)])
    return LogResolver(
        make_call_log_df(
            spark, {"alfa": primary_responses, "bravo": fallback_responses}
        )
    )


def test_log_resolver_replays_recorded_responses(addresses, replay):
    assert collect_sorted_rows(replay(addresses, Provider("alfa"))) == EXPECTED_OUTCOMES


def test_service_resolver_uses_same_retry_policy_as_log_resolver(addresses):
    responses_by_address = {
        address: list(responses) for address, (responses, _) in SCRIPTS.items()
    }

    def connect(provider):
        assert (provider.workers, provider.delay_seconds) == (3, 0.001)

        def geocode(address):
            response = (
                responses_by_address[address].pop(0)
                if responses_by_address[address]
                else None
            )
            if isinstance(response, str):
                raise OSError(response)
            return response

        return geocode

    assert (
        collect_sorted_rows(
            ServiceResolver(connect)(addresses, Provider("alfa", 3, 0.001))
        )
        == EXPECTED_OUTCOMES
    )


def test_connection_failure_does_not_fail_job(addresses):
    resolved_df = ServiceResolver(lambda provider: 1 / 0)(addresses, Provider())
    assert collect_sorted_rows(resolved_df.select("status", "calls").distinct()) == [
        ("error", 3)
    ]


def test_each_address_is_geocoded_once_across_actions(spark, tmp_path):
    def connect(provider):
        def geocode(address):
            with open(tmp_path / address, "a") as counter_file:
                counter_file.write("|")
            return 1.0, 2.0

        return geocode

    records_df = frame(spark, [("a",), ("a",), ("b",)], "home string")
    geocoded_df = Locator(ServiceResolver(connect)).georeference(records_df, "home")
    assert (
        collect_sorted_rows(geocoded_df)
        == collect_sorted_rows(geocoded_df)
        == [("a", 1.0, 2.0), ("a", 1.0, 2.0), ("b", 1.0, 2.0)]
    )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a": "|",
        "b": "|",
    }


def test_requests_respect_provider_rate_limit(addresses):
    def connect(provider):
        start_time = time.monotonic()
        return lambda address: (time.monotonic() - start_time, 0.0)

    elapsed_seconds = max(
        row.lat
        for row in ServiceResolver(connect)(
            addresses, Provider("slow", 1, 0.05)
        ).collect()
    )
    assert elapsed_seconds > 0.05 * (len(SCRIPTS) - 2)


def test_requests_are_staggered_across_workers(addresses):
    timestamp_resolver = ServiceResolver(
        lambda provider: lambda address: (time.time() % 80, 0.0)
    )
    call_times = sorted(
        row.lat
        for row in timestamp_resolver(addresses, Provider("shared", 4, 0.4)).collect()
    )
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[1:])) > 0.2
    )


def test_stored_results_are_scoped_by_provider(spark, addresses, replay, tmp_path):
    store = OutputFolder(spark, str(tmp_path))
    for provider in (Provider("alfa"), Provider("bravo"), Provider("alfa")):
        assert collect_sorted_rows(
            resolve_resumably(addresses, replay, provider, store)
        ) == collect_sorted_rows(replay(addresses, provider))


def test_reused_log_is_scanned_once(spark, addresses, replay):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    resolver = LogResolver(replay.replies.mapInArrow(count_rows, REPLIES), reused=True)
    assert (
        collect_sorted_rows(resolver(addresses, Provider()))
        == collect_sorted_rows(resolver(addresses, Provider()))
        == EXPECTED_OUTCOMES
    )
    assert rows_read.value == replay.replies.count()


def test_resume_after_failure_geocodes_only_pending_addresses(
    spark, addresses, replay, tmp_path
):
    store = OutputFolder(spark, str(tmp_path))
    requested_addresses = []
    remaining_batches = [1]

    def resolve_or_fail(pending_df, provider):
        remaining_batches.pop()
        requested_addresses.extend(row.address for row in pending_df.collect())
        return replay(pending_df, provider)

    with pytest.raises(IndexError):
        resolve_resumably(addresses, resolve_or_fail, Provider(), store, commit_every=4)
    assert 0 < len(requested_addresses) < len(SCRIPTS)
    remaining_batches.append(1)
    assert (
        collect_sorted_rows(
            resolve_resumably(addresses, resolve_or_fail, Provider(), store)
        )
        == EXPECTED_OUTCOMES
    )
    assert sorted(requested_addresses) == sorted(SCRIPTS)


def test_cascade_stops_at_first_successful_provider(addresses, replay):
    resolved_df = resolve_in_cascade(
        addresses, replay, [Provider("alfa"), Provider("bravo")]
    )
    outcomes = {
        row.address: (row.status, row.provider, row.calls, row.lat)
        for row in resolved_df.collect()
    }
    assert outcomes["AT ONCE"] == ("found", "alfa", 1, 20.5)
    assert outcomes["RUNS OUT"] == ("found", "bravo", 3, 1.0)
    assert outcomes["TOO LATE"] == ("error", None, 4, None)
    assert outcomes["NEVER ASKED"] == ("miss", None, 2, None)


def test_get_provider_accepts_only_configured_providers(spark):
    providers_df = frame(spark, [("bravo", 2, 6, 0.1), ("alfa", 1, 8, 0.05)], PROVIDERS)
    assert get_provider(providers_df, "bravo") == Provider("bravo", 6, 0.1)
    with pytest.raises(ValueError, match="alfa, bravo"):
        get_provider(providers_df, "omega")


def test_coordinates_are_overwritten_in_place(spark):
    records_df = frame(
        spark, [(9.0, "a"), (9.0, "A"), (9.0, None)], "LATITUD double, home string"
    )
    resolved_df = frame(spark, [("a", *HERE)], "address string, lat double, lon double")
    assert collect_sorted_rows(attach_coordinates(records_df, resolved_df, "home")) == [
        (20.5, "a", -100.5),
        (None, "A", None),
        (None, None, None),
    ]


def test_skewed_address_join_does_not_drop_or_duplicate_rows(spark, any_size, replay):
    homes = [*["AT ONCE"] * 300, *[None] * 100, " ", "UNKNOWN"]
    records_df = frame(spark, list(enumerate(homes)), "id int, home string")
    overlapping_zones_df = make_zones_df(
        spark, [[[rectangle(-101, 20, -100, 21)]], [[rectangle(-102, 19, -99, 22)]]]
    )
    expected = [
        (n, home, *((*HERE, "1") if home == "AT ONCE" else [None] * 3))
        for n, home in enumerate(homes)
    ]
    assert (
        collect_sorted_rows(
            Locator(replay, overlapping_zones_df).georeference(records_df, "home")
        )
        == expected
    )
