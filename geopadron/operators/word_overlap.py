"""Exact best-match search by word-level Jaccard similarity, without a cross join within each block."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.text import jaccard
from geopadron.scaling.joins import SAMPLE_FRACTION, skew_join
from geopadron.scaling.lineage import (
    MeasuredDataFrame,
    materialize,
    materialize_with_metrics,
    ensure_parallelism,
)
from geopadron.scaling.windows import first_rows
from geopadron.session import run_concurrently, task_count

# A block of at most this many texts is matched within one task.
MAX_TEXTS_PER_TASK = 50_000


def best_overlap(queries: DataFrame, entries: DataFrame, min_score: float) -> DataFrame:
    """Return the best (query, entry, score) for each query with an entry in its block scoring at least ``min_score``.

    Queries have columns (query, block, words) and entries (entry, block, words); words must be distinct and a
    null block matches nothing. Ties are broken by the lowest ``entry``.
    """
    combined = queries.select("query", "block", "words").unionByName(
        entries.select("entry", "block", "words"), allowMissingColumns=True
    )
    texts = measure_texts(combined, min_score)

    def match_short_texts() -> DataFrame:
        num_partitions = max(
            task_count(queries.sparkSession), texts.rows // MAX_TEXTS_PER_TASK
        )
        large_blocks = materialize_with_metrics(
            texts.frame.groupBy("block")
            .count()
            .filter(F.col("count") > MAX_TEXTS_PER_TASK)
        )
        if not large_blocks.rows:
            return subset_pairs_by_block(texts.frame, num_partitions)
        small_block_texts, large_block_texts = (
            skew_join(texts.frame, large_blocks, "block", how)
            for how in ("left_anti", "left_semi")
        )
        return subset_pairs_by_block(small_block_texts, num_partitions).union(
            subset_pairs(large_block_texts, shortest_entries(large_block_texts))
        )

    def match_long_texts() -> DataFrame:
        blocks = texts.frame.filter("spare > 2").select("block").distinct()
        long_texts = skew_join(
            filter_by_length(texts.frame, min_long_length, min_score),
            blocks,
            "block",
            "left_semi",
        )
        prefixes = explode_rare_words(long_texts, word_counts(long_texts))
        return rare_word_pairs(prefixes, prefixes)

    searches = (
        [match_short_texts, match_long_texts]
        if (min_long_length := texts.metrics["shortest_long"])
        else [match_short_texts]
    )
    return select_best_pairs(
        reduce(DataFrame.union, run_concurrently(queries.sparkSession, *searches)),
        min_score,
    )


def measure_texts(texts: DataFrame, min_score: float) -> MeasuredDataFrame:
    """Add ``spare`` to (query, entry, block, words): how many words a text can drop and still reach ``min_score``.

    A text with ``spare > 2`` is *long*; the ``shortest_long`` metric is the minimum word count among long texts.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    max_distance = 1 - Fraction(str(min_score))
    return materialize_with_metrics(
        ensure_parallelism(texts.filter("block IS NOT NULL"), "words")
        .withColumn("words", F.sort_array("words"))
        .withColumn(
            "spare",
            F.expr(
                f"int(size(words) * {max_distance.numerator}BD div {max_distance.denominator})"
            ),
        ),
        shortest_long=F.expr("min(if(spare > 2, size(words), NULL))"),
    )


def filter_by_length(texts: DataFrame, length: int, min_score: float) -> DataFrame:
    """Keep the texts that are long enough to match a text of at least ``length`` words."""
    return texts.filter(F.size("words") >= math.ceil(length * Fraction(str(min_score))))


def select_best_pairs(pairs: DataFrame, min_score: float) -> DataFrame:
    """Return each query's highest-scoring pair that reaches ``min_score``, breaking ties by the lowest entry."""
    return first_rows(
        pairs.filter(F.col("score") >= min_score), ["query"], [F.desc("score"), "entry"]
    )


def shortest_entries(texts: DataFrame) -> DataFrame:
    """Return the shortest entry for each subset from ``explode_subsets``, since no other can score higher on it."""
    entry_subsets = explode_subsets(texts.filter("entry IS NOT NULL")).selectExpr(
        "h1", "h2", "entry", "size AS entry_size"
    )
    return first_rows(entry_subsets, ["h1", "h2"], ["entry_size", "entry"])


def subset_pairs(texts: DataFrame, entry_subsets: DataFrame) -> DataFrame:
    """Generate candidate pairs among texts with ``spare <= 2``, which covers nearly all addresses.

    The intersection of two matching texts is each text minus at most ``spare`` words, so both sides are exploded
    into those subsets and joined on them. The join with ``shortest_entries`` is many-to-one: a street with a
    million houses costs no more per house than any other.
    """
    queries = texts.filter("query IS NOT NULL")
    estimated_counts = explode_subsets(
        queries.sample(SAMPLE_FRACTION, seed=0)
    ).withColumn("records", F.lit(1 / SAMPLE_FRACTION))
    pairs = skew_join(
        explode_subsets(queries).drop("entry", "block"),
        entry_subsets,
        ["h1", "h2"],
        sizes=estimated_counts,
    )
    return pairs.selectExpr(
        "query", "entry", "common / greatest(size + entry_size - common, 1) AS score"
    )


def subset_pairs_by_block(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Compute ``subset_pairs`` for small blocks: each text is shuffled once, and its subsets stay in the partition."""
    shortest_sql = "min(nvl2(entry, struct(size, entry), NULL)) OVER (PARTITION BY h1, h2, block) AS shortest"
    subsets = explode_subsets(texts.repartition(num_partitions, "block")).selectExpr(
        "query", "size", "common", shortest_sql
    )
    pairs = subsets.filter("query IS NOT NULL AND shortest IS NOT NULL")
    return pairs.selectExpr(
        "query",
        "shortest.entry",
        "common / greatest(size + shortest.size - common, 1) AS score",
    )


def explode_subsets(texts: DataFrame) -> DataFrame:
    """Explode each text with ``spare <= 2`` into the word subsets that omit up to ``spare`` words.

    A subset is keyed by two 64-bit XORs of word hashes, so omitting a word takes one more XOR.
    """
    subset_hashes = (
        f"all{n} ^ nvl(get(hashes{n}, i), 0) ^ nvl(get(hashes{n}, j), 0) AS h{n}"
        for n in (1, 2)
    )
    return (
        texts.filter("spare <= 2")
        .selectExpr(
            "*",
            *(
                f"transform(words, word -> xxhash64({n}, block, word)) AS hashes{n}"
                for n in (1, 2)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"aggregate(hashes{n}, 0L, (total, hash) -> total ^ hash) AS all{n}"
                for n in (1, 2)
            ),
        )
        .selectExpr("*", "size(words) AS size")
        .selectExpr("*", "explode(sequence(-1, if(spare > 0, size - 1, -1))) AS i")
        .selectExpr(
            "*", "explode(sequence(-1, if(spare > 1 AND i > 0, i - 1, -1))) AS j"
        )
        .selectExpr(
            "query",
            "entry",
            "block",
            "size",
            "size - int(i >= 0) - int(j >= 0) AS common",
            *subset_hashes,
        )
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """Return word frequencies per block as (block, word, count)."""
    return (
        texts.select("block", F.explode("words").alias("word"))
        .groupBy("block", "word")
        .count()
    )


def explode_rare_words(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Explode each text into one row per ``word`` among its ``spare + 1`` rarest; words without a count sort first."""
    tokens = texts.selectExpr(
        "query", "entry", "block", "spare", "explode(words) AS word"
    )
    with_counts = skew_join(tokens, counts, ["block", "word"], "left")
    ordered = materialize(
        with_counts.groupBy("query", "entry", "block", "spare").agg(
            F.expr("sort_array(collect_list(struct(count, word))).word AS words")
        )
    )
    return ordered.withColumn("word", F.expr("explode(slice(words, 1, spare + 1))"))


def rare_word_pairs(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair texts too long for subset enumeration, using prefix filtering (Vernica, Carey and Li, 2010).

    Two matching texts share a word from ``explode_rare_words``, provided both were ordered by the same counts.
    """
    # Subset matching already covers pairs of short texts, so short queries join only to long entries.
    query_prefixes = queries.filter("query IS NOT NULL").selectExpr(
        "query", "block", "word", "words", "spare > 2 AS long_query"
    )
    entry_prefixes = entries.filter("entry IS NOT NULL").selectExpr(
        "entry",
        "block",
        "word",
        "words AS entry_words",
        "explode(array_distinct(array(true, spare <= 2))) long_query",
    )
    pairs = skew_join(
        query_prefixes,
        entry_prefixes,
        ["block", "word", "long_query"],
        many_to_many=True,
    )
    return pairs.select(
        "query", "entry", jaccard("words", "entry_words").alias("score")
    )
