"""A persistent gazetteer index, built once and reused to match any number of address batches.

``match_gazetteer`` normalises, ranks and shuffles the whole gazetteer on every call. The index stores the result
in bucketed Spark tables instead. Each batch scans them for its own keys, which are broadcast if small enough
and otherwise repartitioned to match the buckets, so the gazetteer is never shuffled again.
"""

from __future__ import annotations

import hashlib
import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.operators import word_overlap
from geopadron.operators.gazetteer import (
    MIN_SCORE,
    with_words_and_block,
    deduplicate_entries,
    match_exact_then_fuzzy,
)
from geopadron.operators.resolvers import Provider, matches_to_answers
from geopadron.scaling.joins import broadcast_limit, choose_join_hint
from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.session import run_concurrently, hadoop_path, task_count
from geopadron.sources.commits import OutputFolder

ENTRIES_PER_BUCKET = 100_000

# The bucketing columns of each index table, which are also its lookup key.
BUCKET_KEYS = {
    "entries": ["match_key"],
    "subsets": ["h1", "h2"],
    "counts": ["block", "word"],
    "prefixes": ["block", "word"],
}


class GazetteerIndex:
    """The latest index committed to a folder, readable from any session. Implements the ``Resolver`` protocol."""

    is_lookup = True

    def __init__(self, store: OutputFolder):
        self._spark = store.spark
        self._path = _qualify_path(store, store.latest().path)
        self._buckets, self.min_score, self._shortest_long = self._spark.read.parquet(
            f"{self._path}/settings"
        ).first()
        for table in BUCKET_KEYS:
            self._register(table)

    @classmethod
    def build(
        cls,
        gazetteer: DataFrame,
        output: str | None = None,
        min_score: float = MIN_SCORE,
        buckets: int | None = None,
    ) -> GazetteerIndex:
        """Atomically build an index for one ``min_score``. Indexes that are already open keep their version."""
        spark = gazetteer.sparkSession
        entries = deduplicate_entries(gazetteer).selectExpr(
            "match_key", "struct(gaz_id, lat, lon) AS entry"
        )
        entry_texts = with_words_and_block(entries).selectExpr(
            "string(NULL) AS query", "entry", "block", "words"
        )
        texts = word_overlap.measure_texts(entry_texts, min_score)
        counts = materialize(word_overlap.word_counts(texts.frame))
        tables = {
            "entries": entries,
            "subsets": word_overlap.shortest_entries(texts.frame),
            "counts": counts,
            "prefixes": word_overlap.explode_rare_words(texts.frame, counts),
        }
        buckets = buckets or max(
            math.ceil(texts.rows / ENTRIES_PER_BUCKET), task_count(spark)
        )
        settings = {
            "buckets": buckets,
            "min_score": min_score,
            "shortest_long": texts.metrics["shortest_long"] or 0,
        }

        def write_table(path: str, df: DataFrame, key_columns: list[str]) -> None:
            writer = (
                df.repartition(buckets, *key_columns)
                .write.bucketBy(buckets, *key_columns)
                .sortBy(*key_columns)
            )
            writer.saveAsTable(_catalog_name(path), "parquet", path=path)

        store = OutputFolder.at(spark, output, "gazetteer_index")
        with store.commit() as commit:
            path = _qualify_path(store, commit.path)
            run_concurrently(
                spark,
                *(
                    partial(write_table, f"{path}/{name}", df, BUCKET_KEYS[name])
                    for name, df in tables.items()
                ),
            )
            commit.write(
                "settings",
                spark.range(1).select(*map(F.lit, settings.values())).toDF(*settings),
            )
        return cls(store)

    def __call__(self, addresses: DataFrame, provider: Provider) -> DataFrame:
        return matches_to_answers(self.match(addresses), addresses.columns)

    def match(self, addresses: DataFrame) -> DataFrame:
        """Match addresses against the indexed gazetteer, with the same result as ``match_gazetteer``."""
        return match_exact_then_fuzzy(
            addresses, partial(self.look_up, "entries"), self._best_overlap
        ).drop("match_key")

    def look_up(self, table: str, queries: DataFrame) -> DataFrame:
        """Semi-join a ``BUCKET_KEYS`` table with the keys in ``queries``, deduplicated to avoid skew from hot keys."""
        key_columns = BUCKET_KEYS[table]
        distinct_keys = materialize_with_metrics(queries.select(key_columns).distinct())
        if distinct_keys.bytes <= broadcast_limit(self._spark):
            keys = F.broadcast(distinct_keys.frame)
        else:
            keys = distinct_keys.frame.repartition(self._buckets, *key_columns).hint(
                choose_join_hint(distinct_keys, self._buckets)
            )
        return self._spark.table(_catalog_name(f"{self._path}/{table}")).join(
            keys, key_columns, "left_semi"
        )

    def _best_overlap(self, queries: DataFrame) -> DataFrame:
        query_texts = queries.selectExpr(
            "query", "string(NULL) AS entry", "block", "words"
        )
        texts = word_overlap.measure_texts(query_texts, self.min_score)
        pairs = word_overlap.subset_pairs(
            texts.frame,
            self.look_up("subsets", word_overlap.explode_subsets(texts.frame)),
        )
        if lengths := [
            length
            for length in (texts.metrics["shortest_long"], self._shortest_long)
            if length
        ]:
            long_texts = word_overlap.filter_by_length(
                texts.frame, min(lengths), self.min_score
            )
            prefixes = word_overlap.explode_rare_words(
                long_texts, self.look_up("counts", word_overlap.word_counts(long_texts))
            )
            pairs = pairs.union(
                word_overlap.rare_word_pairs(
                    prefixes, self.look_up("prefixes", prefixes)
                )
            )
        return word_overlap.select_best_pairs(pairs, self.min_score)

    def _register(self, table: str) -> None:
        """Register a table if missing. Bucketing metadata is held only in the session catalog, which starts empty."""
        path = f"{self._path}/{table}"
        key_sql = ", ".join(BUCKET_KEYS[table])
        if not self._spark.catalog.tableExists(_catalog_name(path)):
            schema_ddl = self._spark.read.parquet(path).schema.toDDL()
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {_catalog_name(path)} ({schema_ddl}) USING parquet
                CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self._buckets} BUCKETS LOCATION '{location}'"""
            )


def _qualify_path(store: OutputFolder, path: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against its warehouse directory."""
    return hadoop_path(store.spark, path)[0].toString()


def _catalog_name(path: str) -> str:
    return f"gazetteer_{path.rpartition('/')[2]}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
