"""A hash-bucketed table with incremental writes and bucket-pruned key lookups."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geopadron.scaling.joins import broadcast_limit, size_aware_join
from geopadron.scaling.lineage import MeasuredDataFrame, materialize_with_metrics
from geopadron.scaling.windows import latest_rows
from geopadron.session import hadoop_path, task_count
from geopadron.sources.commits import Commit, OutputFolder

# This many parts at one level are compacted into one at the next, so a row is rewritten only log(batches) times.
MAX_PARTS = 8


class BucketedTable:
    """A snapshot of the table ``name`` in an output folder, as of the folder's latest commit.

    Every commit to the folder must call ``add`` once, which writes a manifest with the commit and compaction level
    of each bucket's parts. The first commit fixes the number of buckets at the number of shuffle partitions.
    With ``rank``, reads are deduplicated to the highest-ranked row per key, and compaction drops the others.
    """

    def __init__(
        self,
        store: OutputFolder,
        name: str,
        key: Sequence[str],
        rank: Sequence[Column | str] = (),
    ):
        self._store = store
        self._name = name
        self.key = list(key)
        self._rank = rank
        self._count = task_count(store.spark)
        self._schema = None
        self._parts = {}
        if latest_commit := store.newest():
            path, file_system = hadoop_path(
                store.spark, f"{latest_commit.path}/{name}.json"
            )
            with closing(file_system.open(path)) as stream:
                manifest = json.loads(stream.readAllBytes())
            self._count = manifest["buckets"]
            self._schema = StructType.fromJson(manifest["schema"])
            self._parts = {
                int(bucket): parts for bucket, parts in manifest["parts"].items()
            }

    def read(self) -> DataFrame | None:
        """Return all rows, or None before the first commit."""
        return None if self._schema is None else self._winners(self._scan(self._parts))

    def matching(self, batch: DataFrame) -> DataFrame | None:
        """Return the stored rows whose keys appear in ``batch``, or None before the first commit."""
        return (
            None
            if self._schema is None
            else self._winners(self._with_keys(*self._locate(batch.select(self.key))))
        )

    def look_up(self, batch: DataFrame) -> DataFrame | None:
        """Left join a batch with distinct keys to the stored columns it lacks; return None before the first commit.

        A batch too large to broadcast needs a shuffle join anyway, so the stored rows are not prefiltered by key.
        """
        if self._schema is None:
            return None
        batch, buckets = self._locate(batch)
        can_broadcast = batch.bytes <= broadcast_limit(self._store.spark)
        stored = self._winners(
            self._with_keys(batch, buckets)
            if can_broadcast
            else self._in_buckets(buckets)
        )
        missing_cols = (
            name for name in stored.columns if name not in batch.frame.columns
        )
        return batch.frame.join(
            stored.select(*self.key, *missing_cols), self.key, "left"
        )

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the rows of ``batch`` whose keys are not yet stored. The batch must have distinct keys."""
        batch, buckets = self._locate(batch)
        if self._schema is None:
            return batch.frame
        return batch.frame.join(self._with_keys(batch, buckets), self.key, "left_anti")

    def add(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Append rows as a new part of their buckets, compacting as needed, and return them checkpointed."""
        batch, buckets = self._locate(self._winners(df))
        parts, to_compact = dict(self._parts), {}
        for bucket in buckets:
            retained_parts, level = self._parts.get(bucket, []), 0
            while (
                sum(part_level == level for _, part_level in retained_parts)
                >= MAX_PARTS - 1
            ):
                retained_parts, level = [
                    part for part in retained_parts if part[1] > level
                ], level + 1
            to_compact[bucket] = self._parts.get(bucket, [])[len(retained_parts) :]
            parts[bucket] = [*retained_parts, (commit.path.rpartition("/")[2], level)]

        df = (
            self._winners(batch.frame.unionByName(self._scan(to_compact)))
            if any(to_compact.values())
            else batch.frame
        )
        folder = f"{commit.path}/{self._name}"
        bucketed = df.withColumn("bucket", self._bucket())
        bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        path, file_system = hadoop_path(self._store.spark, f"{folder}.json")
        manifest = {
            "buckets": self._count,
            "schema": df.schema.jsonValue(),
            "parts": parts,
        }
        with closing(file_system.create(path, False)) as stream:
            stream.write(json.dumps(manifest).encode())
        return batch.frame

    def _locate(self, batch: DataFrame) -> tuple[MeasuredDataFrame, list[int]]:
        measured = materialize_with_metrics(
            batch, buckets=F.collect_set(self._bucket())
        )
        return measured, measured.metrics["buckets"]

    def _with_keys(
        self, batch: MeasuredDataFrame, buckets: Collection[int]
    ) -> DataFrame:
        """Semi-join the buckets to the batch's keys, without a shuffle if the batch is small enough to broadcast."""
        stored = self._in_buckets(buckets)
        return size_aware_join(
            stored,
            replace(batch, frame=batch.frame.select(self.key)),
            self.key,
            "left_semi",
        )

    def _in_buckets(self, buckets: Collection[int]) -> DataFrame:
        return self._scan({bucket: self._parts.get(bucket, []) for bucket in buckets})

    def _scan(self, parts: Mapping[int, list]) -> DataFrame:
        folders = (
            f"{commit}/{self._name}/bucket={bucket}"
            for bucket in parts
            for commit, _ in parts[bucket]
        )
        return self._store.spark.read.schema(self._schema).parquet(
            *(f"{self._store.path}/{folder}" for folder in folders)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_rows(df, self.key, self._rank) if self._rank else df

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self._count))
