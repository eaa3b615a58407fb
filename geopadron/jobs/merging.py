"""Incrementally upsert batches into stored tables.

The highest-ranked row is kept for each key, so merges are idempotent and order-independent. Each batch
is one atomic commit, and a run resumes from the stored state. A batch writes only its own top row per
key; deduplication across batches happens on read and during occasional compaction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.operators.columns import with_published_names
from geopadron.operators.resolvers import Provider, reply_status
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.lineage import materialize
from geopadron.schema import CLEAN_COLUMNS
from geopadron.session import run_concurrently, task_count
from geopadron.sources.buckets import BucketedTable
from geopadron.sources.commits import OutputFolder

ENROLMENTS_TABLE = "enrolments"
CACHE_TABLE = "geocode_cache"
QUARANTINE_TABLE = "quarantine"
# For partitions with fewer rows than this, a shuffle costs more time than it saves.
MIN_ROWS_TO_DISTRIBUTE = 20_000

_ENROLMENT_KEY = ("ID_PERSONA", "NOMBRE_PROGRAMA", "ANO_PROGRAMA")


def get_enrolments_table(store: OutputFolder) -> BucketedTable:
    """Return the target table of ``merge_enrolments``."""
    return BucketedTable(
        store, ENROLMENTS_TABLE, _ENROLMENT_KEY, ["uploaded_at", "record_id"]
    )


def geocode_cache(store: OutputFolder) -> BucketedTable:
    """Return the target table of ``merge_replies``."""
    rank_columns = [F.col("status") == "found", "requested_at", "reply_id"]
    return BucketedTable(store, CACHE_TABLE, ["provider", "query_text"], rank_columns)


def get_quarantine_table(store: OutputFolder, key_col: str) -> BucketedTable:
    """Return the table of rejected rows and their reasons, deduplicated by ``key_col`` (record_id or reply_id)."""
    return BucketedTable(store, QUARANTINE_TABLE, [key_col])


def merge_enrolments(
    store: OutputFolder,
    batch: DataFrame,
    label: str = "run",
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Clean raw records and upsert the latest per person, programme and year. Quarantine rows with incomplete keys."""
    records = with_published_names(
        select_cleaned_columns(
            batch, "record_id", "uploaded_at", *CLEAN_COLUMNS, rules=rules
        )
    )
    reason = F.coalesce(
        *(F.expr(f"if({name} != '', NULL, 'no {name}')") for name in _ENROLMENT_KEY)
    )
    validated = materialize(records.withColumn("reason", reason))
    accepted = validated.filter("reason IS NULL").drop("reason")
    _merge(store, label, get_enrolments_table(store), accepted, validated, "record_id")


def merge_replies(
    store: OutputFolder,
    batch: DataFrame,
    providers: Sequence[Provider],
    label: str = "run",
) -> None:
    """Upsert the latest hit per provider and query text, falling back to the latest miss. Failed calls are skipped."""
    is_known_provider = F.col("provider").isin(
        [provider.name for provider in providers]
    )
    reason = F.when(~is_known_provider, "unknown provider").otherwise(
        F.expr("if(trim(query_text) != '', NULL, 'no text')")
    )
    validated = batch.withColumn("reason", reason)
    accepted = validated.withColumn("status", reply_status()).filter(
        "reason IS NULL AND status != 'error'"
    )
    cache_entries = accepted.selectExpr(
        "provider",
        "query_text",
        "status",
        "if(status = 'found', lat, NULL) AS lat",
        "if(status = 'found', lon, NULL) AS lon",
        "reply_id",
        "requested_at",
    )
    _merge(store, label, geocode_cache(store), cache_entries, validated, "reply_id")


def iter_pending_year_batches(
    store: OutputFolder,
    df: DataFrame,
    time_col: str,
    key_col: str,
    cumulative: bool = False,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (label, batch) for each calendar year of ``time_col`` not yet committed to the store.

    A ``cumulative`` batch also includes all earlier years. The label starts with the year and contains a checksum
    of the batch's keys, so a batch with new rows is reprocessed. If the input is empty, a new store gets one empty
    batch so that its table is created. In a table stored in arrival order, a year occupies only a few partitions;
    such skewed batches are repartitioned across all cores.
    """
    keys = df.select(
        F.year(time_col).alias("year"), F.spark_partition_id().alias("split"), key_col
    )
    partition_stats = keys.groupBy("year", "split").agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64(key_col)).alias("keys")
    )
    year_stats = sorted(
        partition_stats.groupBy("year")
        .agg(F.sum("rows"), F.bit_xor("keys"), F.max("rows"))
        .collect()
    )
    if cumulative:
        year_stats = list(
            accumulate(
                year_stats,
                lambda acc, row: (
                    row[0],
                    acc[1] + row[1],
                    acc[2] ^ row[2],
                    max(acc[3], row[3]),
                ),
            )
        )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    committed_labels = {commit.label for commit in store.commits()}
    if not year_stats and not committed_labels:
        yield "empty", df
    for year, row_count, checksum, max_partition_rows in year_stats:
        if (
            label := f"{year}_{row_count}_{checksum % 2**64:X}"
        ) not in committed_labels:
            # Filter on a date range because year() prevents predicate pushdown.
            batch = df.filter(f"{time_col} < make_date({year + 1}, 1, 1)")
            batch = (
                batch
                if cumulative
                else batch.filter(f"{time_col} >= make_date({year}, 1, 1)")
            )
            is_skewed = max_partition_rows > max(
                1.5 * row_count / parallelism, MIN_ROWS_TO_DISTRIBUTE
            )
            yield label, (
                batch.repartition(task_count(df.sparkSession), key_col)
                if is_skewed
                else batch
            )


def _merge(
    store: OutputFolder,
    label: str,
    table: BucketedTable,
    accepted: DataFrame,
    validated: DataFrame,
    key_col: str,
) -> None:
    """Upsert the accepted rows and quarantine newly rejected rows from ``validated`` in a single commit."""
    with store.commit(label) as commit:

        def quarantine_rejected_rows() -> None:
            quarantine = get_quarantine_table(store, key_col)
            quarantine.add(
                commit,
                quarantine.unseen(validated.filter("reason IS NOT NULL").distinct()),
            )

        run_concurrently(
            store.spark, lambda: table.add(commit, accepted), quarantine_rejected_rows
        )
