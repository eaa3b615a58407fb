"""Incrementally sessionize the geocoding call log stream into runs of calls per provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.sources.buckets import BucketedTable
from geopadron.sources.commits import Commit, OutputFolder
from geopadron.streaming.batches import commit_each_batch

CALLS_TABLE = "calls"
RUNS_TABLE = "runs"
MAX_GAP_SECONDS = 300


def track_runs(
    replies: DataFrame,
    providers: DataFrame,
    output: OutputFolder,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each provider's calls into the ``runs`` table. A late call may merge two runs.

    Each batch is pre-aggregated into time buckets as wide as the maximum gap, since calls in one bucket
    always belong to the same run. Merging with the stored runs in the batch's time range then needs at most
    one row per bucket, regardless of a provider's call volume.
    """
    max_gap = f"INTERVAL {max_gap_seconds} SECONDS"
    duration_sql = "double(CAST(ended_at - started_at AS decimal(18, 6)))"
    time_bounds = {
        "first": f"min(started_at) - {max_gap}",
        "last": f"max(ended_at) + {max_gap}",
    }

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        history = BucketedTable(output, CALLS_TABLE, ["reply_id"])
        calls = history.add(commit, _deduplicate_calls(batch_df, history))
        time_bucket = F.expr(
            f"(requested_at - TIMESTAMP_NTZ'0001-01-01') div {max_gap} AS slot"
        )
        intervals = calls.groupBy("provider", time_bucket).agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failures"),
        )
        intervals = materialize_with_metrics(
            intervals.drop("slot"),
            **{name: F.expr(f"string({sql})") for name, sql in time_bounds.items()},
        )
        runs = _merge_intervals(intervals.frame, max_gap)
        if output.newest():
            stored_runs = output.read(RUNS_TABLE).select(*runs.columns)
            lower_bound, upper_bound = (
                F.lit(intervals.metrics[name]).cast("timestamp_ntz")
                for name in time_bounds
            )
            in_range = F.coalesce(
                (F.col("ended_at") >= lower_bound)
                & (F.col("started_at") <= upper_bound),
                F.lit(False),
            )
            runs = _merge_intervals(
                intervals.frame.union(stored_runs.filter(in_range)), max_gap
            ).union(stored_runs.filter(~in_range))
        runs_with_limits = runs.join(
            providers.select("provider", "delay_seconds"), "provider", "left"
        )
        commit.write(
            RUNS_TABLE,
            runs_with_limits.selectExpr(
                *runs.columns, f"{duration_sql} < delay_seconds * (calls - 1) too_fast"
            ),
        )

    return commit_each_batch(replies, output, process_batch, every)


def _deduplicate_calls(batch_df: DataFrame, history: BucketedTable) -> DataFrame:
    """Deduplicate calls within the batch and against earlier batches."""
    failed_sql = "outcome NOT IN ('found', 'not_found') AS failed"
    return history.unseen(
        batch_df.selectExpr(
            "reply_id", "provider", "requested_at", failed_sql
        ).distinct()
    )


def _merge_intervals(intervals: DataFrame, max_gap: str) -> DataFrame:
    provider_window = Window.partitionBy("provider").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        provider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_gap", F.col("started_at") - previous_end > F.expr(max_gap)
    )
    return (
        flagged.withColumn("run_no", F.count_if("after_gap").over(provider_window))
        .groupBy("provider", "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("calls").alias("calls"),
            F.sum("failures").alias("failures"),
        )
        .drop("run_no")
    )
