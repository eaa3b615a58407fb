"""Tests for streaming jobs across restarts, late-arriving rows and replayed micro-batches."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from geopadron.operators.geocoding import Locator
from geopadron.plans import streams, workbooks
from geopadron.sources.commits import OutputFolder
from geopadron.sources.files import open_files
from geopadron.sources.tables import read_table
from geopadron.streaming import enrolments
from geopadron.streaming.batches import commit_each_batch
from geopadron.streaming.call_runs import track_runs
from geopadron.streaming.inbox import current_rows, watch_inbox
from tests.sheets import fill_folder, make_workbook
from tests.support import (
    PROVIDERS,
    REGISTRY,
    REPLIES,
    arrow_table,
    frame,
    make_zones_df,
    rectangle,
    make_registry_rows,
    collect_sorted_rows,
)

NOON = datetime(2024, 6, 1, 12)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, f"{tmp_path}/output")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes rows to a new landing file and returns the landing folder as a stream."""
    (tmp_path / "landing").mkdir()

    def append_rows(rows, ddl):
        pq.write_table(
            arrow_table(rows, ddl), tmp_path / "landing" / f"{uuid.uuid4().hex}.parquet"
        )
        return spark.readStream.schema(ddl).parquet(f"{tmp_path}/landing")

    return append_rows


def simulate_crash_before_checkpoint(output):
    """Simulate a crash after the batch is written but before Spark records it in the checkpoint."""
    for commit_file in Path(output.path, "_progress/commits").glob("*0*"):
        commit_file.unlink()


def test_failed_or_replayed_batch_is_committed_exactly_once(arrive, output):
    def write_batch(batch_df, commit):
        commit.write("rows", batch_df)

    def fail_after_writing(batch_df, commit):
        write_batch(batch_df, commit)
        raise OSError("stopped")

    with pytest.raises(StreamingQueryException):
        commit_each_batch(
            arrive([(1,)], "n int"), output, fail_after_writing
        ).awaitTermination()
    assert output.read_all("rows") is None
    commit_each_batch(arrive([(2,)], "n int"), output, write_batch).awaitTermination()
    commit_each_batch(arrive([(3,)], "n int"), output, write_batch).awaitTermination()
    assert collect_sorted_rows(output.read_all("rows")) == [(1,), (2,), (3,)]


def test_cleaned_rows_are_appended_exactly_once(spark, arrive, output):
    first, second = make_registry_rows(
        [{"calle": "Av. Pino"}, {"calle": "S/N", "uploaded_at": datetime(1999, 1, 1)}]
    )
    enrolments.clean_stream(arrive([first], REGISTRY), output).awaitTermination()
    simulate_crash_before_checkpoint(output)
    enrolments.clean_stream(arrive([], REGISTRY), output).awaitTermination()
    enrolments.clean_stream(arrive([second], REGISTRY), output).awaitTermination()
    records_df = spark.read.parquet(f"{output.path}/records")
    assert collect_sorted_rows(records_df.select("record_id", "CALLE")) == [
        (1, "AVENIDA PINO"),
        (2, ""),
    ]


def test_address_is_queued_only_when_first_seen(spark, arrive, output):
    address_suffix = ", corregidora, queretaro"
    reply_rows = [
        (1, "x", f"olmo{address_suffix}", NOON, "not_found"),
        (2, "x", f"pino{address_suffix}", NOON, "timeout"),
    ]
    replies_df = frame(spark, reply_rows, REPLIES)
    for streets, expected_street in (
        (["Pino", "Pino", "Olmo"], "PINO"),
        (["pino", "Roble"], "ROBLE"),
    ):
        stream_df = arrive(
            make_registry_rows({"calle": street} for street in streets), REGISTRY
        )
        enrolments.queue_new_addresses(stream_df, replies_df, output).awaitTermination()
        assert collect_sorted_rows(output.read("queue")) == [
            (expected_street + address_suffix.upper(),)
        ]


def make_stub_locator(spark, lat):
    """Return a locator that geocodes every address to ``lat``. Of the latitudes tested, only 1 is inside a zone."""

    def resolver(addresses, provider):
        return addresses.selectExpr(
            "*", "'found' AS status", "1 AS calls", f"{lat}D AS lat", "1D AS lon"
        )

    return Locator(resolver, make_zones_df(spark, [[[rectangle(0, 0, 2, 2)]]]))


def test_repeated_address_reuses_first_geocoding_result(spark, arrive, output):
    first_row, *later_rows = make_registry_rows(
        [{"calle": "Pino"}, {"calle": "PINO"}, {"calle": "Olmo"}]
    )
    enrolments.georeference_stream(
        arrive([first_row], REGISTRY), make_stub_locator(spark, 1), output
    ).awaitTermination()
    enrolments.georeference_stream(
        arrive(later_rows, REGISTRY), make_stub_locator(spark, 5), output
    ).awaitTermination()
    records_df = output.read_all("records").select(
        "record_id", "latitud", "seccion_electoral"
    )
    assert collect_sorted_rows(records_df) == [
        (1, 1.0, "1"),
        (2, 1.0, "1"),
        (3, 5.0, None),
    ]


def test_late_row_is_counted_once_on_its_event_date(spark, arrive, output):
    first_row, late_row = make_registry_rows([{"calle": "Pino"}, {"calle": "Olmo"}])
    enrolments.track_daily_coverage(
        arrive([first_row], REGISTRY), make_stub_locator(spark, 1), output
    ).awaitTermination()
    simulate_crash_before_checkpoint(output)
    out_of_zone_locator = make_stub_locator(spark, 5)
    enrolments.track_daily_coverage(
        arrive([], REGISTRY), out_of_zone_locator, output
    ).awaitTermination()
    enrolments.track_daily_coverage(
        arrive([late_row], REGISTRY), out_of_zone_locator, output
    ).awaitTermination()
    assert collect_sorted_rows(output.read("coverage")) == [(NOON.date(), 2, 2, 1)]


def test_late_call_merges_runs_and_duplicates_are_ignored(spark, arrive, output):
    def make_call(offset_seconds, outcome="found", provider="alfa"):
        return (
            offset_seconds,
            provider,
            "x",
            NOON + timedelta(seconds=offset_seconds),
            outcome,
        )

    def process_calls(*calls):
        track_runs(
            arrive(calls, REPLIES),
            frame(spark, [("alfa", 1, 1, 250.0)], PROVIDERS),
            output,
        ).awaitTermination()
        return collect_sorted_rows(
            output.read("runs").select("provider", "calls", "failures", "too_fast")
        )

    assert (
        process_calls(make_call(0), make_call(0), make_call(600))
        == [("alfa", 1, 0, False)] * 2
    )
    assert process_calls(make_call(300, "timeout"), make_call(600), make_call(901)) == [
        ("alfa", 1, 0, False),
        ("alfa", 3, 1, False),
    ]
    assert process_calls(make_call(700), make_call(5, provider="omega")) == [
        ("alfa", 5, 1, True),
        ("omega", 1, 0, None),
    ]


def test_current_rows_use_latest_accepted_version_per_path(spark, output, tmp_path):
    uploads = {
        "2": (2, "a"),
        "9": (2, "b"),
        "1": (1, "a"),
        "3": (3, "a"),
        "4": (4, "a"),
        "5": (5, "b"),
        "6": (6, "b"),
    }
    log_rows = [
        (f"{name}.xlsx", int(name), path, NOON + timedelta(day))
        for name, (day, path) in uploads.items()
    ]
    log_df = frame(
        spark,
        log_rows,
        "stored_as string, workbook_id bigint, file_path string, uploaded_at timestamp_ntz",
    )

    def ingest_files(files):
        inbox = fill_folder(
            tmp_path / "inbox",
            {f"{name}.xlsx": content for name, content in files.items()},
        )
        watch_inbox(inbox, output, upload_log=log_df).awaitTermination()
        return collect_sorted_rows(
            current_rows(output).select("file_path", "workbook_id", "calle")
        )

    pino, olmo = {"Calle": "Pino"}, {"Calle": "Olmo"}
    initial_files = {2: make_workbook(pino, olmo), 9: make_workbook(pino), 6: b""}
    assert ingest_files(initial_files) == [
        ("a", 2, "OLMO"),
        ("a", 2, "PINO"),
        ("b", 9, "PINO"),
    ]
    assert ingest_files(
        {
            1: make_workbook(pino),
            3: make_workbook(olmo),
            4: b"broken",
            5: make_workbook(),
        }
    ) == [("a", 3, "OLMO")]
    assert collect_sorted_rows(output.read_all("quarantine").select("workbook_id")) == [
        (4,),
        (6,),
    ]


def test_inbox_backfill_matches_batch_job(spark, data_dir, output):
    accepted_df = workbooks.validate_workbooks(spark, data_dir).filter("status = 'ok'")
    versions_df = read_table(spark, data_dir, "workbooks").join(
        accepted_df, "workbook_id"
    )
    latest_id_by_path = {
        path: workbook_id
        for path, _, workbook_id in collect_sorted_rows(
            versions_df.select("file_path", "uploaded_at", "workbook_id")
        )
    }
    expected = [
        row
        for row in collect_sorted_rows(workbooks.clean_workbooks_job(spark, data_dir))
        if row[0] in latest_id_by_path.values()
    ]
    streamed_df = streams.stream_workbook_inbox(spark, data_dir, output.path).replace(
        "", None
    )
    assert (
        collect_sorted_rows(
            streamed_df.select("workbook_id", "source_row", *streamed_df.columns[3:])
        )
        == expected
    )
    assert streams.stream_workbook_inbox(spark, data_dir, output.path).count() == len(
        expected
    )
    assert len(output.commits()) == 3


def test_rerunning_completed_backfill_is_noop(spark, small_dir, output):
    first_result = collect_sorted_rows(
        streams.stream_geocoding_runs(spark, small_dir, output.path)
    )
    assert (
        collect_sorted_rows(
            streams.stream_geocoding_runs(spark, small_dir, output.path)
        )
        == first_result
    )
    assert len(output.commits()) == 3


@pytest.mark.parametrize("files", [1, 2, 3])
def test_backfill_ingests_file_added_to_small_table(spark, output, tmp_path, files):
    (table_dir := tmp_path / "registry.parquet").mkdir()
    rows = make_registry_rows([{}] * 10 * (files + 1))
    for part in range(files + 1):
        pq.write_table(
            arrow_table(rows[10 * part : 10 * part + 10], REGISTRY),
            table_dir / f"{part}.parquet",
        )
        if part >= files - 1:
            records_df = streams.stream_clean_registry(
                spark, str(tmp_path), output.path
            )
            assert collect_sorted_rows(records_df.select("record_id")) == [
                (n + 1,) for n in range(10 * part + 10)
            ]


def test_overwritten_inbox_file_replaces_previous_rows(spark, output, tmp_path):
    for streets in (["OLMO", "PINO"], ["ROBLE"]):
        inbox = fill_folder(
            tmp_path / "inbox",
            {"_a.xlsx": make_workbook(*({"Calle": street} for street in streets))},
        )
        watch_inbox(inbox, output).awaitTermination()
        assert collect_sorted_rows(current_rows(output).select("calle")) == list(
            zip(streets)
        )
    watch_inbox(inbox, output).awaitTermination()
    assert len(output.commits()) == 2


def test_inaccessible_file_is_ingested_once_accessible(
    spark, output, tmp_path, monkeypatch
):
    files = {
        f"{street}.xlsx": make_workbook({"Calle": street})
        for street in ("OLMO", "PINO", "ROBLE")
    }
    inbox = fill_folder(tmp_path / "inbox", files)
    log_schema = "stored_as string, workbook_id bigint, file_path string, uploaded_at timestamp_ntz"
    log_df = spark.createDataFrame([("PINO.xlsx", 1, "sent.xlsx", NOON)], log_schema)

    readable_dir = fill_folder(tmp_path / "readable", {"OLMO.xlsx": files["OLMO.xlsx"]})
    with monkeypatch.context() as patch:
        patch.setattr(
            "geopadron.streaming.inbox.open_files",
            lambda listing, _: open_files(listing, readable_dir),
        )
        for _ in range(2):
            watch_inbox(inbox, output, upload_log=log_df).awaitTermination()
    assert collect_sorted_rows(current_rows(output).select("calle")) == [("OLMO",)]
    assert len(output.commits()) == 1

    watch_inbox(inbox, output, upload_log=log_df).awaitTermination()
    assert collect_sorted_rows(current_rows(output).select("calle")) == [
        ("OLMO",),
        ("PINO",),
        ("ROBLE",),
    ]
    assert output.read_all("quarantine").isEmpty()
