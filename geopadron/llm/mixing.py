"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its queue's
cumulative word count, including the document itself, divided by the source's weight. Sorting all documents by
that time interleaves the sources so that *every* prefix of the mix has the target proportions, and the mix is
the longest prefix within the budget. An exhausted queue's share is redistributed to the others by weight.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.llm.frames import word_count
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import MeasuredDataFrame, materialize_with_metrics
from geopadron.scaling.windows import with_window_columns
from geopadron.schema import unique_column_name
from geopadron.session import task_count

# Adds a weight column to a DataFrame with one row per source and a source_size column.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float], default: float = 0) -> Weighting:
    """Return a weighting that looks up weights by source name. The key None matches the null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        numbered = with_window_columns(
            flagged, [], ["unnamed", "source"], running={"turn": F.lit(1)}
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("turn") - 1) % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


class Mixture:
    """A mix of ``budget`` words (default: ``share`` of all words), using each document at most ``max_epochs`` times.

    Null is treated as a regular source. Texts without words and sources without a positive weight are never sampled.
    Ids may be null or duplicated; only rows with the same id, source and text are queued and sampled together. The
    result is deterministic for a given seed, regardless of input partitioning. No source is ever sorted in a single
    task, and there is no limit on the number of sources.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        share: float = 1.0,
        budget: int | None = None,
        max_epochs: int = 1,
        seed: int = 0,
        id_col: str = "doc_id",
        source_col: str = "source",
        text_col: str = "text",
    ):
        if max_epochs < 1 or share < 0 or (budget or 0) < 0:
            raise ValueError(
                "max_epochs must be at least 1 and the budget must not be negative"
            )
        # Wrap the join key in a struct to make the join null-safe.
        queue_key = F.struct(F.col(source_col).cast("string").alias("source")).alias(
            "queue"
        )
        text = F.col(text_col).cast("string")
        self._docs = docs
        self._entry = F.struct(
            queue_key,
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text).alias("text_hash"),
        )
        doc_sizes = docs.select(
            self._entry.alias("entry"), word_count(text).alias("size")
        )
        doc_sizes = materialize_with_metrics(doc_sizes, words=F.sum("size"))
        self._sized = doc_sizes.frame.withColumn("queue", F.col("entry.queue"))
        budget = share * (doc_sizes.metrics["words"] or 0) if budget is None else budget

        sources = self._sized.groupBy("queue").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("records")
        )
        sources = weighting(
            materialize_with_metrics(sources).frame.withColumn(
                "source", F.col("queue.source")
            )
        )
        self._sources = _with_targets(sources, budget, max_epochs)
        self._schedule = self._queued(budget, max_epochs, seed)

    def targets(self) -> DataFrame:
        """Return one row per source with source, source_size, weight and target (its target word count)."""
        return self._sources.frame.select("source", "source_size", "weight", "target")

    def allocation(self) -> DataFrame:
        """Return each row's doc_id, size, source-level source_size and target, taken (size * copies), copies, source."""
        copy_counts = self._schedule.frame.groupBy("entry").agg(
            F.count("*").alias("copies")
        )
        with_counts = skew_join(
            self._with_source(self._sized), copy_counts, "entry", "left"
        ).fillna(0, "copies")
        sampled_words = "size * copies AS taken"
        return with_counts.selectExpr(
            "entry.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
        )

    def documents(self, position_col: str = "position") -> DataFrame:
        """Return each input row as many times as it was sampled, sorted by 1-based position in the mix."""
        key_col = unique_column_name(self._docs, "_entry")
        order_col = unique_column_name(self._docs, "_position")
        schedule = self._schedule.frame.toDF(key_col, order_col)
        sizes = self._sized.select(
            F.col("entry").alias(key_col), F.lit(1).alias("records")
        )
        sampled = skew_join(
            self._docs.withColumn(key_col, self._entry), schedule, key_col, sizes=sizes
        )
        # Positions are contiguous, so even range partitioning needs no sampling pass over the texts.
        num_partitions = task_count(self._docs.sparkSession)
        partition_id = F.expr(
            f"int(({order_col} - 1) * {num_partitions} DIV {self._schedule.rows or 1})"
        )
        partitioned = sampled.repartitionById(num_partitions, partition_id)
        return (
            partitioned.sortWithinPartitions(order_col)
            .withColumn(position_col, F.col(order_col))
            .drop(key_col, order_col)
        )

    def _with_source(self, df: DataFrame) -> DataFrame:
        return skew_join(df, self._sources, "queue", sizes=self._sources.frame)

    def _queued(self, budget: float, max_epochs: int, seed: int) -> MeasuredDataFrame:
        """Return (entry, position) for each document copy scheduled within the budget."""
        entries = (
            self._sized.filter("size > 0")
            .groupBy("queue", "entry")
            .agg(F.sum("size").alias("size"))
        )
        weighted = self._with_source(entries).filter("weight > 0")
        copies = weighted.selectExpr(
            "queue",
            "entry",
            "size",
            "weight",
            f"explode(sequence(1, {max_epochs})) AS epoch",
        )
        shuffled = materialize_with_metrics(
            copies.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "entry"))
        )
        order_cols = ["epoch", "draw", "entry"]
        cumulative = with_window_columns(
            shuffled, ["queue"], order_cols, running={"served": "size"}
        )
        finish_times = materialize_with_metrics(
            cumulative.selectExpr("served / weight AS finish", "size", *order_cols)
        )
        ordered = with_window_columns(
            finish_times,
            [],
            ["finish", *order_cols],
            running={"words": "size", "position": F.lit(1)},
        )
        return materialize_with_metrics(
            ordered.filter(F.col("words") <= budget).select("entry", "position")
        )


def _with_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> MeasuredDataFrame:
    """Allocate the budget by weight, redistributing whatever exceeds a source's supply (water-filling).

    Sort the sources in order of exhaustion and, for each, assume all earlier ones are exhausted. The remaining budget
    divided by the remaining weight is a lower bound on the true words per unit weight, and the largest bound is exact.
    """
    sources = sources.withColumn(
        "weight", F.expr("greatest(nanvl(double(weight), 0), 0)")
    )
    sources = materialize_with_metrics(
        sources.withColumn("supply", F.col("source_size") * max_epochs)
    )
    active_sources = sources.frame.filter("weight > 0").selectExpr(
        "queue", "supply", "weight", "supply / weight AS runs_out"
    )
    window_sums = {
        "running": {"supplied": "supply", "weighed": "weight"},
        "total": {"overall": "weight"},
    }
    lower_bound = (budget - F.expr("supplied - supply")) / F.expr(
        "greatest(overall - weighed, 0) + weight"
    )
    words_per_weight = (
        with_window_columns(active_sources, [], ["runs_out", "queue"], **window_sums)
        .agg(F.max(lower_bound))
        .first()[0]
        or 0.0
    )
    return materialize_with_metrics(
        sources.frame.withColumn(
            "target",
            F.least(F.col("supply").cast("double"), F.col("weight") * words_per_weight),
        )
    )
