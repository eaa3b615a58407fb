"""Streaming jobs that process raw registry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopadron.operators.cleaning import clean_registry, select_cleaned_columns
from geopadron.operators.columns import with_published_names
from geopadron.operators.geocoding import Locator, distinct_addresses
from geopadron.reports.coverage import coverage_report
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.lineage import materialize
from geopadron.schema import ADDRESS
from geopadron.sources.buckets import BucketedTable
from geopadron.sources.commits import Commit, OutputFolder
from geopadron.streaming.batches import commit_each_batch, start

RECORDS_TABLE = "records"
QUEUE_TABLE = "queue"
ADDRESSES_TABLE = "addresses"
COVERAGE_TABLE = "coverage"

# Raw columns used to build the canonical address.
ADDRESS_CELLS = ("calle", "numext", "numint", "colonia", "codigopostal")


def clean_stream(
    raw_stream: DataFrame,
    output: OutputFolder,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append cleaned rows to the Parquet table ``<output>/records`` using Spark's exactly-once file sink."""
    records = with_published_names(clean_registry(raw_stream, rules))
    return start(
        records.writeStream.format("parquet").option(
            "path", f"{output.path}/{RECORDS_TABLE}"
        ),
        output,
        every,
    )


def queue_new_addresses(
    raw_stream: DataFrame,
    replies: DataFrame,
    output: OutputFolder,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new address to ``queue``, unless a provider has already returned ``found`` or ``not_found`` for it."""
    answered_queries = materialize(
        replies.filter("outcome IN ('found', 'not_found')")
        .select("query_text")
        .distinct()
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        addresses = distinct_addresses(
            select_cleaned_columns(batch_df, ADDRESS, rules=rules)
        ).select("address")
        history = BucketedTable(output, ADDRESSES_TABLE, ["address"])
        new_addresses = history.add(commit, history.unseen(addresses))
        commit.write(
            QUEUE_TABLE,
            new_addresses.join(
                answered_queries, F.expr("lower(address) = query_text"), "left_anti"
            ),
        )

    return commit_each_batch(raw_stream, output, process_batch, every)


def georeference_stream(
    raw_stream: DataFrame,
    locator: Locator,
    output: OutputFolder,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append each row's address, coordinates and section to ``records``, reusing the first result for each address."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        records = materialize(
            select_cleaned_columns(batch_df, "record_id", ADDRESS, rules=rules)
        )
        commit.write(
            RECORDS_TABLE, _georeference_incrementally(records, locator, output, commit)
        )

    return commit_each_batch(raw_stream, output, process_batch, every)


def track_daily_coverage(
    raw_stream: DataFrame,
    locator: Locator,
    output: OutputFolder,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts per upload day in ``coverage``. The latest commit holds the running totals."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        records = select_cleaned_columns(
            batch_df, ADDRESS, rules=rules, upload_day=F.to_date("uploaded_at")
        )
        address_counts = materialize(
            records.groupBy("upload_day", ADDRESS).agg(F.count("*").alias("records"))
        )
        daily_coverage = coverage_report(
            _georeference_incrementally(address_counts, locator, output, commit),
            ["upload_day"],
        )
        if output.newest():
            sum_exprs = (F.sum(name).alias(name) for name in daily_coverage.columns[1:])
            daily_coverage = (
                daily_coverage.unionByName(output.read(COVERAGE_TABLE))
                .groupBy("upload_day")
                .agg(*sum_exprs)
            )
        commit.write(COVERAGE_TABLE, daily_coverage)

    return commit_each_batch(raw_stream, output, process_batch, every)


def _georeference_incrementally(
    records: DataFrame, locator: Locator, output: OutputFolder, commit: Commit
) -> DataFrame:
    """Attach locations to records, geocoding only new addresses and caching the results in the ``addresses`` table."""
    history = BucketedTable(output, ADDRESSES_TABLE, ["address"])
    addresses = distinct_addresses(records)
    if (lookup_df := history.look_up(addresses)) is None:
        return locator.attach(
            records, history.add(commit, locator.locate(materialize(addresses)))
        )
    lookup_results = materialize(lookup_df)
    new_locations = history.add(
        commit,
        locator.locate(
            lookup_results.filter("status IS NULL").select(*addresses.columns)
        ),
    )
    return locator.attach(
        records, lookup_results.filter("status IS NOT NULL").unionByName(new_locations)
    )
