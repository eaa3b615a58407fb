"""Shared streaming utilities: replay a table as a stream and commit each micro-batch exactly once.

Late rows are always processed, so there are no watermarks. Jobs store their state in their
output tables, where the skew-resistant batch operators can use it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from geopadron.sources.commits import Commit, OutputFolder

REPLAY_BATCHES = 3
MAX_ROWS_PER_FILE = 1_000_000
# The last file of each copy task is undersized. Several files per core keep batches and their tasks balanced.
FILES_PER_CORE = 3
# By default, the file source skips a file that is copied in with a modification time over a week old.
UNLIMITED_FILE_AGE = "36500d"


def replay_table(
    path: str,
    output: OutputFolder,
    num_batches: int = REPLAY_BATCHES,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Replay a Parquet table as a stream of micro-batches to backfill the job that writes to ``output``.

    A stream cannot split a file across batches, and source files may be of any size. Each call therefore first
    stages any new files in the output folder, rewritten to a uniform, bounded size. All rows are kept, projected
    to ``columns`` if given. The staged files form ``num_batches`` batches regardless of table size: every batch
    scans the job's static tables and its history, so a growing batch count would take quadratic time.
    """
    spark = output.spark
    source_df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    row_count = source_df.count()
    rows_per_file = min(
        max(math.ceil(row_count / (num_batches * num_cores * FILES_PER_CORE)), 1),
        MAX_ROWS_PER_FILE,
    )

    # Convert the path to a glob so that it can also refer to a single file.
    path_glob = re.sub(r"(\w)/*$", r"[\1]", path)
    source_stream = (
        spark.readStream.schema(source_df.schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(path_glob)
    )
    if columns is not None:
        source_stream = source_stream.drop(
            *(name for name in source_df.columns if name not in columns)
        )
    staging = OutputFolder(spark, f"{output.path}/replayed")
    writer = source_stream.writeStream.format("parquet").options(
        path=f"{staging.path}/rows", maxRecordsPerFile=rows_per_file
    )
    start(writer, staging, every=None).awaitTermination()
    num_files = len(
        spark.read.schema(source_stream.schema)
        .parquet(f"{staging.path}/rows")
        .inputFiles()
    )
    # Rounding up must leave at least one file for the last batch.
    files_per_batch = (
        min(math.ceil(num_files / num_batches), (num_files - 1) // (num_batches - 1))
        if num_batches > 1
        else num_files
    )
    options = {
        "maxFilesPerTrigger": max(files_per_batch, 1),
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    return (
        spark.readStream.schema(source_stream.schema)
        .options(**options)
        .parquet(f"{staging.path}/rows")
    )


def start(
    writer: DataStreamWriter, output: OutputFolder, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to its output folder.

    ``every`` is the trigger interval, such as "1 minute". Without it, the query processes all available input and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output.path}/_progress")
        .trigger(**trigger)
        .start()
    )


def commit_each_batch(
    stream: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame, Commit], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` with one commit per micro-batch, skipping committed batches replayed after a restart."""

    def commit_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        latest_commit = output.newest()
        if (
            latest_commit is None
            or int(latest_commit.label.removeprefix("batch")) < batch_id
        ):
            with output.commit(f"batch{batch_id}") as commit:
                process_batch(batch_df, commit)

    return start(stream.writeStream.foreachBatch(commit_batch_once), output, every)
