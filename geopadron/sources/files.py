"""Distributed file listing, reading and writing on executors."""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import reduce
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geopadron.scaling.lineage import (
    MeasuredDataFrame,
    materialize,
    materialize_with_metrics,
)
from geopadron.scaling.windows import with_window_columns
from geopadron.session import hadoop_path, task_count

BYTES_PER_TASK = 32 << 20
# Estimated cost of opening a file, as the number of bytes that could be processed in the same time.
FILE_OPEN_COST_BYTES = 4 << 10
# Target Arrow batch size for files and sheet rows sent to and from Python, exceeded by at most one file or row.
BYTES_PER_BATCH = 1 << 20

# Creates a staged file, passes its output stream to a writer callback, and returns the file's name.
Stage = Callable[[Callable[[BinaryIO], object]], str]

_LISTING_BATCH_SIZE = 10_000
_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "modified_ns": pa.int64(), "size": pa.int64()}
)


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read every file under ``folder`` that ends in ``suffix``, using ``list_files`` and ``open_files``."""
    return open_files(list_files(spark, folder, suffix), folder)


def list_files(spark: SparkSession, folder: str, suffix: str) -> MeasuredDataFrame:
    """List a single file, or all files under a folder that end in ``suffix`` (case-insensitive).

    Returns (file_path, modified_ns, size), with ``file_path`` relative to the folder. The metrics are the total
    ``size`` and the ``largest`` file size. Tasks traverse the subfolders breadth-first. Spark's built-in listing
    would skip empty files and names that start with ``_`` or ``.``.
    """
    uri = _to_uri(spark, folder)
    is_file = _is_file(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for name in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            entries = filesystem.get_file_info(
                [root] if is_file else fs.FileSelector(f"{root}/{name}".rstrip("/"))
            )
            matches = (
                info
                for info in entries
                if is_file or _is_folder(info) or info.path.lower().endswith(suffix)
            )
            for chunk in batched(matches, _LISTING_BATCH_SIZE):
                names = [info.path[len(root) + 1 :] or info.base_name for info in chunk]
                sizes = [None if _is_folder(info) else info.size or 0 for info in chunk]
                yield pa.record_batch(
                    [names, [info.mtime_ns or 0 for info in chunk], sizes],
                    schema=_LISTING_SCHEMA,
                )

    folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    levels = []
    while folders_df is not None:
        entries_df = folders_df.mapInArrow(
            list_folders, "file_path string, modified_ns bigint, size bigint"
        )
        levels.append(
            level := materialize_with_metrics(
                entries_df,
                files=F.count("size"),
                size=F.sum("size"),
                largest=F.max("size"),
            )
        )
        num_tasks = min(level.rows - level.metrics["files"], task_count(spark))
        folders_df = (
            level.frame.filter("size IS NULL").repartition(num_tasks, "file_path")
            if num_tasks
            else None
        )
    files_df = reduce(DataFrame.union, (level.frame for level in levels)).filter(
        "size IS NOT NULL"
    )
    count, size = (
        sum(level.metrics[name] or 0 for level in levels) for name in ("files", "size")
    )
    max_size = max(level.metrics["largest"] or 0 for level in levels)
    return MeasuredDataFrame(
        files_df,
        count,
        sum(level.bytes for level in levels),
        {"size": size, "largest": max_size},
    )


def open_files(listing: MeasuredDataFrame, folder: str) -> DataFrame:
    """Read the listed files as (file_path, uploaded_at, file_bytes), scaling the task count to their total ``size``.

    ``uploaded_at`` is the modification time in UTC. ``file_bytes`` is null if the file is missing or access is denied.
    Files are partitioned by size: a task exceeds its even share, or ``BYTES_PER_TASK``, by at most one file.
    """
    spark = listing.frame.sparkSession
    uri = _to_uri(spark, folder)
    is_file = _is_file(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            start, contents, buffered_bytes = 0, [], 0
            for end, name in enumerate(batch[0].to_pylist(), 1):
                contents.append(
                    _read_bytes(filesystem, root if is_file else f"{root}/{name}")
                )
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    yield batch[start:end].append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    start, contents, buffered_bytes = end, [], 0

    total_cost = (listing.metrics["size"] or 0) + FILE_OPEN_COST_BYTES * listing.rows
    num_tasks = max(
        math.ceil(total_cost / BYTES_PER_TASK),
        min(listing.rows, spark.sparkContext.defaultParallelism),
        1,
    )
    cumulative_df = with_window_columns(
        listing,
        [],
        ["size", "file_path"],
        running={"filled": F.col("size") + FILE_OPEN_COST_BYTES},
    )
    partitioned_df = cumulative_df.repartitionById(
        num_tasks, F.expr(f"int((filled - 1) DIV {total_cost // num_tasks + 1})")
    )
    uploaded_at_expr = "TIMESTAMP_NTZ'1970-01-01' + INTERVAL 1 MICROSECOND * (modified_ns DIV 1000) AS uploaded_at"
    output_schema = "file_path string, uploaded_at timestamp_ntz, file_bytes binary"
    return partitioned_df.selectExpr("file_path", uploaded_at_expr).mapInArrow(
        read_partition, output_schema
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to ``BYTES_PER_BATCH`` for jobs started by this thread, unless the session sets a limit.

    By default a worker receives up to 10,000 whole files per batch, and retains one batch while it reads the next.
    """
    sc = spark.sparkContext
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = sc.getLocalProperty(config_key)
    sc.setLocalProperty(config_key, str(BYTES_PER_BATCH))
    try:
        yield
    finally:
        sc.setLocalProperty(config_key, previous_value)


def file_opener(spark: SparkSession, folder: str) -> Callable[[str], pa.NativeFile]:
    """Return a function for tasks to open a listed file for random access. Inaccessible files read as empty."""
    uri = _to_uri(spark, folder)
    is_file = _is_file(spark, folder)

    def open_file(name: str) -> pa.NativeFile:
        filesystem, root = _resolve_filesystem(uri)
        try:
            return filesystem.open_input_file(root if is_file else f"{root}/{name}")
        except (FileNotFoundError, PermissionError):
            return pa.BufferReader(b"")

    return open_file


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Eagerly write each row (name, content) as a file under ``folder``, and return the file names."""

    def write_batches(
        batches: Iterator[pa.RecordBatch], stage_file: Stage
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            staged_names = [
                stage_file(lambda stream: stream.write(content.as_buffer()))
                for content in batch["content"]
            ]
            yield pa.record_batch(
                {
                    "file_name": batch["name"],
                    "staged": pa.array(staged_names, pa.string()),
                }
            )

    contents_df = files_df.selectExpr("name", "binary(content) AS content")
    return write_staged(
        contents_df, folder, write_batches, "file_name string, staged string"
    ).toDF("name")


def write_staged(
    df: DataFrame,
    folder: str,
    write_batches: Callable[
        [Iterator[pa.RecordBatch], Stage], Iterator[pa.RecordBatch]
    ],
    manifest_schema: StructType | str,
) -> DataFrame:
    """Eagerly write files under ``folder`` with commit and abort semantics, and return their manifest.

    Each task calls ``write_batches`` to stage files under unique names and report each one's ``staged`` name and
    final ``file_name``. Spark keeps the manifest of only one attempt per task. Once all tasks have succeeded, a
    second job renames those files. Output from failed or duplicate attempts is deleted along with the staging
    folder created by this call. If writing fails, no files are committed.
    """
    uri = _to_uri(df.sparkSession, folder)
    staging_dir = f"_staging-{uuid.uuid4().hex}"

    def stage_file(write_content: Callable[[BinaryIO], object]) -> str:
        (filesystem, root), name = (
            _resolve_filesystem(uri),
            f"{staging_dir}/{uuid.uuid4().hex}",
        )
        with filesystem.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=1 << 16
        ) as stream:
            write_content(stream)
        return name

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in write_batches(batches, stage_file):
            for name in batch["file_name"].to_pylist():
                if name.startswith("/") or ".." in name.split("/"):
                    raise ValueError(f"file name leads out of the folder: {name}")
            yield batch

    def commit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            for staged_name, name in zip(*batch.to_pydict().values()):
                # An earlier attempt of this task may have already moved the file.
                source_info, target_info = filesystem.get_file_info(
                    [f"{root}/{staged_name}", f"{root}/{name}"]
                )
                if source_info.is_file or not target_info.is_file:
                    filesystem.create_dir(posixpath.dirname(target_info.path))
                    filesystem.move(source_info.path, target_info.path)
            yield batch

    filesystem, root = _resolve_filesystem(uri)
    filesystem.create_dir(f"{root}/{staging_dir}")
    try:
        with small_batches(df.sparkSession):
            manifest_df = materialize(df.mapInArrow(stage_partition, manifest_schema))
        renames_df = manifest_df.select("staged", "file_name")
        renames_df.mapInArrow(commit_partition, renames_df.schema).write.format(
            "noop"
        ).mode("append").save()
        return manifest_df.drop("staged")
    finally:
        # Tasks being cancelled may still stage files. A cleanup error must not mask the original write failure.
        with suppress(OSError):
            filesystem.delete_dir(f"{root}/{staging_dir}")


def are_nested(spark: SparkSession, folder_a: str, folder_b: str) -> bool:
    """Return whether two folders are the same or one contains the other."""
    outer, inner = sorted(
        (f"{_to_uri(spark, folder)}/" for folder in (folder_a, folder_b)), key=len
    )
    return inner.startswith(outer)


def _to_uri(spark: SparkSession, folder: str) -> str:
    return hadoop_path(spark, folder)[0].toString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    filesystem, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return filesystem, root.rstrip("/")


def _is_file(spark: SparkSession, path: str) -> bool:
    filesystem, root = _resolve_filesystem(_to_uri(spark, path))
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"there is no file or folder {path}")
    return info.is_file


def _is_folder(info: fs.FileInfo) -> bool:
    return info.type == fs.FileType.Directory


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return None
