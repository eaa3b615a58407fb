"""An atomic commit protocol for output in plain folders.

Every write goes to a new numbered subfolder and is committed only once an empty marker of the same name
exists in ``_committed``. Creating one file is atomic on every store, so readers never see a partial
write, and nothing is ever renamed or deleted. A folder supports only one writer at a time.
The ``_newest`` file points to the last write that was about to commit, so most readers skip the directory listing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from geopadron.session import run_concurrently, hadoop_path, new_temp_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A single atomic write of any number of tables and files under ``path``."""

    number: int
    label: str
    path: str

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table to this commit and return a DataFrame backed by the written files."""
        df.write.parquet(f"{self.path}/{table}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.path}/{table}")

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently and return DataFrames backed by the written files."""
        spark = next(iter(tables.values())).sparkSession
        return run_concurrently(
            spark, *(partial(self.write, table, df) for table, df in tables.items())
        )


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder. Its commits are either full snapshots (``read``) or appends (``read_all``)."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, prefix: str) -> OutputFolder:
        """The folder at ``path``, or without one a new folder under ``spark.checkpoint.dir``."""
        return cls(
            spark, str(path).rstrip("/") if path else new_temp_path(spark, prefix)
        )

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        marker_dir, file_system = hadoop_path(self.spark, f"{self.path}/_committed")
        statuses = (
            file_system.listStatus(marker_dir) if file_system.exists(marker_dir) else []
        )
        names = sorted(status.getPath().getName() for status in statuses)
        return [self._commit(name) for name in names]

    def newest(self) -> Commit | None:
        """Return the latest completed commit, or None if there is none."""
        pointer_path, file_system = hadoop_path(self.spark, f"{self.path}/_newest")
        with suppress(Py4JJavaError), closing(file_system.open(pointer_path)) as stream:
            name = stream.readAllBytes().decode(errors="replace")
            if name and file_system.exists(
                hadoop_path(self.spark, f"{self.path}/_committed/{name}")[0]
            ):
                return self._commit(name)
        return next(reversed(self.commits()), None)

    def latest(self) -> Commit:
        """Return the latest completed commit, or raise FileNotFoundError if there is none."""
        if (commit := self.newest()) is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return commit

    def next_number(self) -> int:
        """Return the sequence number of the next commit."""
        return commit.number + 1 if (commit := self.newest()) else 1

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[Commit]:
        """Open a commit that becomes visible if and only if the block exits without an error."""
        if "/" in label:
            raise ValueError(f"a label cannot hold a slash: {label}")
        name = f"{self.next_number():08d}-{uuid.uuid4().hex[:8]}-{label}"
        yield self._commit(name)
        pointer_path, file_system = hadoop_path(self.spark, f"{self.path}/_newest")
        with closing(file_system.create(pointer_path, True)) as stream:
            stream.write(name.encode())
        marker_path, file_system = hadoop_path(
            self.spark, f"{self.path}/_committed/{name}"
        )
        file_system.create(marker_path, False).close()
        log.info("committed %s/%s", self.path, name)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Commit a single table and return a DataFrame backed by the written files."""
        with self.commit() as commit:
            return commit.write(table, df)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest commit."""
        return self.spark.read.parquet(f"{self.latest().path}/{table}")

    def read_all(self, table: str) -> DataFrame | None:
        """Return the union of a table's rows across all commits, or None before the first commit."""
        paths = [f"{commit.path}/{table}" for commit in self.commits()]
        return self.spark.read.parquet(*paths) if paths else None

    def _commit(self, name: str) -> Commit:
        number, _, label = name.split("-", 2)
        return Commit(int(number), label, f"{self.path}/{name}")


def publish(df: DataFrame, output: str | None, table: str) -> DataFrame:
    """Commit ``df`` as a new table version under ``output`` and return a DataFrame backed by the written files."""
    return OutputFolder.at(df.sparkSession, output, table).publish(table, df)
