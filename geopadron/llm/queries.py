"""Predefined corpus queries over a directory of tables. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron.llm.bpe import decode_tokens, encode_texts, read_ranks
from geopadron.llm.classifier import QualityModel, fit_quality_model
from geopadron.llm.jaccard import JaccardJoin
from geopadron.llm.line_rules import apply_quality_rules
from geopadron.llm.mixing import Mixture, round_robin_weights
from geopadron.llm.neighbours import nearest_neighbours
from geopadron.llm.passages import remove_repeats
from geopadron.llm.piece_model import PieceModel
from geopadron.llm.pieces import decode_pieces, encode_pieces
from geopadron.llm.sharding import write_shards
from geopadron.llm.urls import UrlRule, classify_urls
from geopadron.session import new_temp_path
from geopadron.sources.tables import read_table

MIN_QUALITY = 0.7
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
SHARDS = 64
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 100 = 0"), k=10
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of its token ids and decoded bytes."""
    ranks = load_default_ranks(tokenizer_dir)
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks
    )
    return decode_tokens(encoded_df.select("doc_id", "token_ids"), ranks).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document, verify against the sentencepiece library, and return digests of ids and decoded text."""
    model = load_default_piece_model(tokenizer_dir)
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        model,
        verify=True,
    )
    return decode_pieces(encoded_df.select("doc_id", "piece_ids"), model).selectExpr(
        "doc_id",
        "bigint(size(piece_ids)) AS n_tokens",
        "sha2(array_join(CAST(piece_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the default mixture."""
    return build_default_mixture(read_table(spark, data_dir, "documents")).allocation()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag each document as kept unless short, repetitive or mostly source boilerplate."""
    evaluated_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "removed_lines",
        "removed_words",
        "depleted",
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to balanced shards and return them with their slot and shard."""
    return write_shards(
        read_table(spark, data_dir, "documents"),
        output or new_temp_path(spark, "shards"),
        SHARDS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.75 on 5-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag whether its label was held out of training."""
    scored_df = fit_default_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def fit_default_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the labelled documents in ``data_dir``, holding out a quarter of the labels."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5x the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return Mixture(docs, round_robin_weights(3, 1, 2), share=1.5, max_epochs=2)


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the 50,256-token BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceModel.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)
    )


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL for a query. Only available for queries with a file in ``sql/``."""
    return (Path(__file__).with_name("sql") / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
