"""Quality rules that remove boilerplate lines and reject boilerplate documents, using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopadron.llm.frames import (
    WHITE_SPACE,
    evaluate_once,
    with_fields,
    word_count,
    split_words,
)
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.schema import unique_column_name

# The characters that count as symbols.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``max_documents`` of its host's documents, or in at least
    ``min_documents`` and more than ``max_host_share`` of them. A document is flagged as ``depleted`` if it loses more
    than ``max_removed_share`` of its words. It fails the base checks if its original text has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` percent of its words in repeated trigrams.
    """

    max_documents: int = 20
    min_documents: int = 5
    max_host_share: float = 0.3
    max_removed_share: float = 0.7
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add the ``text_metrics`` fields, the ``remove_frequent_lines`` columns, base_failed and kept to every row.

    Existing columns with those names are replaced. For null or empty text, all metrics are 0 and kept is false.
    """
    text = F.col(text_col).cast("string")
    annotated = _remove_boilerplate(
        with_fields(docs, text_metrics(text)), docs, rules, host_col, text_col
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    annotated = annotated.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )
    return annotated.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def remove_frequent_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add clean_text, removed_lines, removed_words and depleted to every row, replacing columns with those names.

    Lines are compared after normalizing case, whitespace and numbers; blank lines are kept. Identical texts count
    as one document, so duplication alone never makes a line boilerplate. Null is treated as a regular host, and
    null text stays null. Texts are shuffled only if clean_text or the text column is selected downstream.
    """
    return _remove_boilerplate(docs, docs, rules, host_col, text_col)


def text_metrics(text: Column) -> Column:
    """Return a struct of document-level counts.

    The fields are n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank lines that
    duplicate an earlier line) and n_repeat_words (words in trigrams that occur more than once).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_dup_lines": evaluate_once(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_ngram_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(split_words(text), compute_metrics)


def line_hash(line: Column) -> Column:
    """Hash a line after lowercasing, collapsing whitespace and replacing numbers with 0. Return null if it is blank."""
    # Nearly all whitespace is single spaces, which are cheaper to skip than to replace.
    collapsed = F.trim(
        F.regexp_replace(line, rf"[\x09-\x0D][{WHITE_SPACE}]*| [{WHITE_SPACE}]+", " ")
    )
    return F.when(
        line.rlike(f"[^{WHITE_SPACE}]"),
        F.xxhash64(F.regexp_replace(F.lower(collapsed), "[0-9]+", "0")),
    )


def _line_summary(line: Column) -> Column:
    return F.struct(line_hash(line).alias("line"), word_count(line).alias("words"))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting by hash makes duplicates adjacent, keeping long texts at O(n log n)."""

    def hash_trigram(start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(trigram_hash.alias("hash"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def find_duplicate_indices(hashes: Column) -> Column:
            return F.filter(
                F.sequence(F.lit(1), F.size(hashes) - 1),
                lambda i: hashes[i] == hashes[i - 1],
            )

        def get_word_positions(i: Column) -> Column:
            return F.array(
                *(
                    trigrams[i - lag]["start"] + offset
                    for lag in (0, 1)
                    for offset in (0, 1, 2)
                )
            )

        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        evaluate_once(trigrams["hash"], find_duplicate_indices),
                        get_word_positions,
                    )
                )
            )
        )

    return evaluate_once(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
        ),
        count_covered_words,
    )


def _remove_boilerplate(
    df: DataFrame, docs: DataFrame, rules: LineRules, host_col: str, text_col: str
) -> DataFrame:
    """Find frequent lines in ``docs`` and remove them from ``df``, which has the same rows and any extra columns."""
    text = F.col(text_col).cast("string")
    host_hash = F.xxhash64(F.col(host_col).isNull(), F.col(host_col).cast("string"))
    key_col = unique_column_name(df, "_document")
    boilerplate_col = unique_column_name(df, "_boilerplate")
    lines = F.transform(F.split(text, "\n"), _line_summary)
    hashed_docs = docs.select(
        host_hash.alias("host"),
        F.xxhash64(host_hash, text).alias("document"),
        lines.alias("lines"),
    )
    distinct_docs = hashed_docs.groupBy("host", "document").agg(
        F.first("lines").alias("lines"), F.count("*").alias("records")
    )
    texts = materialize(distinct_docs)

    boilerplate = _find_boilerplate(texts, rules).toDF(key_col, boilerplate_col)
    sizes = texts.select(F.col("document").alias(key_col), "records")
    joined = skew_join(
        df.withColumn(key_col, F.xxhash64(host_hash, text)),
        boilerplate,
        key_col,
        "left",
        sizes,
    )
    removed_positions = F.col(boilerplate_col)["positions"]

    def join_remaining_lines(raw_lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(raw_lines) - 1), removed_positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: raw_lines[position]), "\n"
        )

    output_columns = {
        "clean_text": F.when(removed_positions.isNull(), text).otherwise(
            evaluate_once(F.split(text, "\n"), join_remaining_lines)
        ),
        "removed_lines": F.coalesce(F.array_size(removed_positions), F.lit(0)).cast(
            "long"
        ),
        "removed_words": F.coalesce(F.col(boilerplate_col)["words"], F.lit(0)),
        "depleted": F.coalesce(F.col(boilerplate_col)["depleted"], F.lit(False)),
    }
    return joined.withColumns(output_columns).drop(key_col, boilerplate_col)


def _find_boilerplate(texts: DataFrame, rules: LineRules) -> DataFrame:
    """Return boilerplate line positions, their word count and the depleted flag for each affected distinct document."""
    total_words = "aggregate(lines.words, 0L, (total, words) -> total + words) AS total"
    lines = texts.selectExpr("host", "document", "lines", total_words)
    lines = lines.selectExpr(
        "host", "document", "total", "posexplode(lines) AS (position, entry)"
    )
    lines = lines.selectExpr("* EXCEPT (entry)", "entry.*").filter("line IS NOT NULL")

    # Deduplicate lines per document so document frequency is a plain count, partially aggregated before the shuffle.
    distinct_lines = texts.selectExpr(
        "host", "explode(array_distinct(array_compact(lines.line))) AS line"
    )
    counts = distinct_lines.groupBy("host", "line").agg(F.count("*").alias("records"))
    counts = counts.filter(
        (F.col("records") > rules.max_documents)
        | (F.col("records") >= rules.min_documents)
    )
    hosts = materialize_with_metrics(
        texts.groupBy("host").agg(F.count("*").alias("documents"))
    )
    counts = skew_join(
        counts,
        hosts,
        "host",
        sizes=hosts.frame.withColumnRenamed("documents", "records"),
    )
    threshold = F.least(
        F.lit(rules.max_documents), F.col("documents") * rules.max_host_share
    )
    frequent_lines = materialize_with_metrics(
        counts.filter(F.col("records") > threshold).select("host", "line", "records")
    )

    removed_by_doc = skew_join(
        lines, frequent_lines, ["host", "line"], "left_semi", frequent_lines.frame
    ).groupBy("document")
    exceeds_removal_limit = F.sum("words") > F.max("total") * rules.max_removed_share
    fields = (
        F.collect_list("position").alias("positions"),
        F.sum("words").alias("words"),
        exceeds_removal_limit.alias("depleted"),
    )
    return removed_by_doc.agg(F.struct(*fields))
