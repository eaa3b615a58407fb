"""Incrementally ingest an upload folder into a cleaned table that exposes the latest accepted workbook per path."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.operators.columns import with_published_names, with_working_names
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.scaling.windows import latest_rows
from geopadron.schema import CLEAN_COLUMNS
from geopadron.sources.buckets import BucketedTable
from geopadron.sources.commits import OutputFolder
from geopadron.sources.files import list_files, open_files
from geopadron.sources.workbooks import (
    FILE_ACCESS_ERROR,
    SUFFIX,
    Workbooks,
    assign_workbook_ids,
)
from geopadron.streaming.batches import start

log = logging.getLogger(__name__)


def watch_inbox(
    inbox: str,
    output: OutputFolder,
    files_per_batch: int = 10_000,
    upload_log: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest and clean new or overwritten XLSX files under ``inbox``. Read the result with ``current_rows``.

    A file version is identified by its path, modification time and size. Spark's file source reads each path
    only once, so a rate source drives polling instead, and each trigger ingests the uncommitted versions. A name
    in the upload log (see ``assign_workbook_ids``) counts as one upload, however often it is overwritten.

    Batches are append-only: each writes its rows, its rejected files and one record per accepted version.
    Committing a newer version atomically supersedes all rows for its path without rewriting any data.
    A file that cannot be opened is neither marked as processed nor quarantined, so every later trigger retries it.
    """
    spark = output.spark

    def get_processed_files() -> BucketedTable:
        return BucketedTable(output, "taken", ["file_path", "version"])

    def ingest_files(file_versions: DataFrame) -> None:
        listing = materialize_with_metrics(file_versions, size=F.sum("size"))
        workbooks = Workbooks.unpack(
            assign_workbook_ids(open_files(listing, inbox), upload_log)
        )
        retry_files = materialize_with_metrics(
            _stored_names(
                workbooks.rejected().filter(F.col("reason") == FILE_ACCESS_ERROR),
                upload_log,
            )
        )
        if retry_files.rows:
            log.warning(
                "%d files under %s could not be opened and will be tried again",
                retry_files.rows,
                inbox,
            )
        if retry_files.rows == listing.rows:
            return
        rejected = workbooks.rejected().filter(F.col("reason") != FILE_ACCESS_ERROR)
        records = select_cleaned_columns(
            workbooks.rows(), "source_row", "workbook_id", *CLEAN_COLUMNS, rules=rules
        )
        accepted = workbooks.accepted().select(
            "file_path", "uploaded_at", "workbook_id", "data_rows"
        )
        with output.commit("batch") as commit:
            get_processed_files().add(
                commit, listing.frame.join(retry_files.frame, "file_path", "left_anti")
            )
            commit.write_all(
                rows=with_published_names(records),
                versions=accepted,
                quarantine=rejected,
            )

    def poll_inbox(*_: object) -> None:
        files = list_files(spark, inbox, SUFFIX).frame.withColumn(
            "version", F.concat_ws(" ", "modified_ns", "size")
        )
        if upload_log is not None:
            flagged_files = files.join(
                upload_log.selectExpr("stored_as AS file_path", "'' AS logged"),
                "file_path",
                "left",
            )
            files = flagged_files.withColumn(
                "version", F.coalesce("logged", "version")
            ).drop("logged")
        new_files = materialize_with_metrics(get_processed_files().unseen(files))
        num_batches = math.ceil(new_files.rows / files_per_batch)
        for batch_index in range(num_batches):
            ingest_files(
                new_files.frame.filter(
                    f"pmod(xxhash64(file_path), {num_batches}) = {batch_index}"
                )
            )

    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(
        rate_stream.writeStream.foreachBatch(poll_inbox),
        OutputFolder.at(spark, None, "clock"),
        every,
    )


def current_rows(output: OutputFolder) -> DataFrame:
    """Return the cleaned rows of the latest accepted workbook for each path."""
    if not output.commits():
        columns_ddl = ", ".join(f"{name} string" for name in CLEAN_COLUMNS)
        return output.spark.createDataFrame(
            [],
            f"file_path string, source_row bigint, workbook_id bigint, {columns_ddl}",
        )
    # List versions before rows, so a concurrent commit only adds rows that the join filters out.
    latest_versions = latest_rows(
        output.read_all("versions"), ["file_path"], ["uploaded_at", "workbook_id"]
    )
    records = with_working_names(output.read_all("rows"))
    row_counts = latest_versions.selectExpr("workbook_id", "data_rows AS records")
    joined = skew_join(
        records,
        latest_versions.select("workbook_id", "file_path"),
        "workbook_id",
        sizes=row_counts,
    )
    return joined.select("file_path", *records.columns)


def _stored_names(files: DataFrame, upload_log: DataFrame | None) -> DataFrame:
    """Return the name each identified file is stored under in the inbox, as ``file_path``."""
    if upload_log is None:
        return files.select("file_path")
    joined = files.join(
        upload_log.select("workbook_id", "stored_as"), "workbook_id", "left"
    )
    return joined.selectExpr("coalesce(stored_as, file_path) AS file_path")
