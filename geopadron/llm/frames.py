"""DataFrame and column helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.schema import unique_column_name

WHITE_SPACE = r"\x20\x09-\x0D"
FILTER_SLOTS = 1 << 20
ARROW_BATCH_BYTES = 2 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    The default batch of 10,000 documents uses tens of megabytes of off-heap memory, several times over per task.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def split_words(text: Column) -> Column:
    """Split text into words on whitespace, returning an empty array for null."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{WHITE_SPACE}]+"), 0
    )


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.size(split_words(text)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in the single-column ``keys_df`` and the rest.

    Only the first DataFrame needs to be joined. Membership is tested with a Bloom filter of at most ``FILTER_SLOTS``
    64-bit words, so the broadcast size is bounded; a very large key set only raises the false positive rate.
    """

    def hash_to_slot_and_bit(value: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(value)
        bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftrightunsigned(key_hash, 58).cast("int"),
        )
        return F.pmod(key_hash, F.lit(FILTER_SLOTS)), bit

    slot, bit = hash_to_slot_and_bit(F.col("key"))
    slot_col = unique_column_name(df, "_slot")
    bits_col = unique_column_name(df, "_bits")
    bloom_df = materialize_with_metrics(
        keys_df.toDF("key")
        .groupBy(slot.alias(slot_col))
        .agg(F.bit_or(bit).alias(bits_col))
    ).frame
    slot, bit = hash_to_slot_and_bit(key)
    joined_df = df.join(F.broadcast(bloom_df), slot == F.col(slot_col), "left")
    might_match = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit) != 0
    return joined_df.filter(might_match).drop(slot_col, bits_col), joined_df.filter(
        ~might_match
    ).drop(slot_col, bits_col)
