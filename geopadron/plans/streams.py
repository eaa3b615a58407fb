"""Backfills that run each streaming job over a stored table until it catches up, then return its output."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from geopadron.operators.columns import with_working_names
from geopadron.operators.gazetteer_index import GazetteerIndex
from geopadron.operators.geocoding import Locator
from geopadron.plans.inputs import build_log_locator
from geopadron.schema import CLEAN_COLUMNS
from geopadron.sources.archives import restore_workbooks
from geopadron.sources.commits import OutputFolder
from geopadron.sources.tables import read_gazetteer, read_table, table_path
from geopadron.streaming import call_runs, enrolments, inbox
from geopadron.streaming.batches import REPLAY_BATCHES, replay_table


def stream_clean_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming enrolments and append each to the cleaned table exactly once."""
    store = OutputFolder.at(spark, output, "cleaned_stream")
    enrolments.clean_stream(
        replay_table(table_path(data_dir, "registry"), store), store
    ).awaitTermination()
    stored = with_working_names(
        spark.read.parquet(f"{store.path}/{enrolments.RECORDS_TABLE}")
    )
    return stored.select("record_id", "uploaded_at", *CLEAN_COLUMNS)


def stream_new_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Queue each address for geocoding when first seen, unless it already has a provider response."""
    store = OutputFolder.at(spark, output, "address_queue")
    stream = replay_table(
        table_path(data_dir, "registry"), store, columns=enrolments.ADDRESS_CELLS
    )
    enrolments.queue_new_addresses(
        stream, read_table(spark, data_dir, "geocoder_replies"), store
    ).awaitTermination()
    return store.read_all(enrolments.QUEUE_TABLE)


def stream_georeference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign coordinates and a section to incoming enrolments, reusing geocodes from earlier micro-batches."""
    store = OutputFolder.at(spark, output, "georeferenced_stream")
    stream = replay_table(
        table_path(data_dir, "registry"),
        store,
        columns=("record_id", *enrolments.ADDRESS_CELLS),
    )
    enrolments.georeference_stream(
        stream, build_log_locator(spark, data_dir, reused=True), store
    ).awaitTermination()
    return store.read_all(enrolments.RECORDS_TABLE)


def stream_georeference_offline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Georeference incoming enrolments offline, using a persisted gazetteer index that is built only once."""
    store = OutputFolder.at(spark, output, "offline_stream")
    index_store = OutputFolder(spark, f"{store.path}/gazetteer_index")
    index = (
        GazetteerIndex(index_store)
        if index_store.newest()
        else GazetteerIndex.build(read_gazetteer(spark, data_dir), index_store.path)
    )
    stream = replay_table(
        table_path(data_dir, "registry"),
        store,
        columns=("record_id", *enrolments.ADDRESS_CELLS),
    )
    enrolments.georeference_stream(
        stream, Locator(index, read_table(spark, data_dir, "zones")), store
    ).awaitTermination()
    return store.read_all(enrolments.RECORDS_TABLE)


def stream_daily_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain coverage counts per upload date, including late-arriving records."""
    store = OutputFolder.at(spark, output, "daily_coverage")
    stream = replay_table(
        table_path(data_dir, "registry"),
        store,
        columns=("uploaded_at", *enrolments.ADDRESS_CELLS),
    )
    enrolments.track_daily_coverage(
        stream, build_log_locator(spark, data_dir, reused=True), store
    ).awaitTermination()
    return store.read(enrolments.COVERAGE_TABLE)


def stream_geocoding_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise the call log into runs per provider, reporting outages and rate limit violations."""
    store = OutputFolder.at(spark, output, "geocoding_runs")
    responses = replay_table(table_path(data_dir, "geocoder_replies"), store)
    call_runs.track_runs(
        responses, read_table(spark, data_dir, "providers"), store
    ).awaitTermination()
    return store.read(call_runs.RUNS_TABLE)


def stream_workbook_inbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Watch an upload folder and keep the cleaned rows of the latest accepted workbook for each path."""
    store = OutputFolder.at(spark, output, "inbox")
    uploads = restore_workbooks(
        read_table(spark, data_dir, "workbooks"), f"{store.path}/replayed"
    )
    files_per_batch = max(math.ceil(uploads.log.count() / REPLAY_BATCHES), 1)
    inbox.watch_inbox(
        uploads.path, store, files_per_batch, uploads.log
    ).awaitTermination()
    return inbox.current_rows(store)
