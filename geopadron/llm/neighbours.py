"""Approximate nearest neighbour search using random rotation and binary quantization (Gao and Long, 2024).

Each vector is mean-centred and randomly rotated, and the signs of the result form its binary code.
With two scalars per vector, the code gives an unbiased estimate of any inner product and a bound on its error.
Exact distances are computed only for vectors that, within that bound, could be among a query's nearest neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.llm.words import to_binary_array, to_bytes_and_offsets
from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.scaling.windows import top_rows

# Approximate block size. Each task holds one index block and one query block.
BLOCK_BYTES = 32 << 20
MIN_BLOCK_ROWS = 2_000
# Rotated queries are quantized to this many bits per coordinate.
QUERY_BITS = 4


@dataclass(frozen=True)
class Quantizer:
    """The data centroid and a rotation with orthonormal rows that maps centred vectors to one coordinate per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and rotate the vectors. The rotation preserves norms and distances."""
        return (vectors - self.centre) @ self.rotation

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each centred vector's bit-packed code, its norm and its cosine similarity to the code."""
        rotated = self.rotate(vectors)
        radius = np.linalg.norm(rotated, axis=1)
        projection = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        cosine = np.divide(projection, radius, np.ones_like(radius), where=radius > 0)
        return np.packbits(rotated > 0, axis=1), radius, cosine


@dataclass(frozen=True)
class BitIndex:
    """An index of at most ``rows`` vectors, stored as (vec_id, vector, code, radius, cosine), and its quantizer."""

    entries: DataFrame
    rows: int
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        min_bits: int = 256,
        seed: int = 0,
    ) -> BitIndex:
        """Index every valid vector, using one bit per dimension and at least ``min_bits`` bits.

        Rows with a null id are skipped, as are vectors that are null, zero, or contain a null or non-finite value.
        Ids are integers. Mixed vector dimensions raise ValueError; use ``nearest_neighbours`` for those.
        """
        vectors = _filter_valid_vectors(df, id_col, vector_col)
        dimensions, max_dimensions, row_count = vectors.selectExpr(
            "min(size(vector))", "max(size(vector))", "count(*)"
        ).first()
        if dimensions != max_dimensions:
            raise ValueError(
                f"one index cannot hold vectors of {dimensions} and of {max_dimensions} numbers"
            )
        dimensions = dimensions or 1
        means = dict(
            vectors.select(F.posexplode("vector"))
            .groupBy("pos")
            .agg(F.avg("col"))
            .collect()
        )
        bits = 64 * math.ceil(max(dimensions, min_bits) / 64)
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, dimensions))
        )[0].T
        quantizer = Quantizer(
            np.array([means.get(position, 0.0) for position in range(dimensions)]),
            rotation,
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                packed, radius, cosine = quantizer.encode(_to_matrix(batch["vector"]))
                codes = to_binary_array(
                    packed.ravel(), np.arange(len(batch) + 1) * packed.shape[1]
                )
                code_columns = {"code": codes, "radius": radius, "cosine": cosine}
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "vector": batch["vector"],
                        **code_columns,
                    }
                )

        schema = f"{vectors.schema.toDDL()}, code binary, radius double, cosine double"
        return cls(
            materialize(vectors.distinct().mapInArrow(encode, schema)),
            row_count,
            quantizer,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        confidence: float = 3.0,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each valid query's ``k`` nearest results, ties by ascending id.

        The score is the exact Euclidean distance in double precision. ``confidence`` is the error bound in standard
        deviations: at 3, a true neighbour is missed about once in a thousand times at worst. An id duplicated in the
        index or the queries appears once, with its smallest distance. Queries whose dimension differs from the
        index's have no results, and an empty input returns no rows.

        Both the index and the queries are split into blocks and each task searches one pair, so neither has a size limit.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        quantizer = self.quantizer
        cores = queries.sparkSession.sparkContext.defaultParallelism
        dimensions, bits = quantizer.rotation.shape
        valid_queries = materialize_with_metrics(
            _filter_valid_vectors(queries, id_col, vector_col)
            .filter(F.size("vector") == dimensions)
            .distinct()
        )
        query_blocks = math.ceil(
            max(valid_queries.rows * (dimensions + 3 * k) * 8 / BLOCK_BYTES, 1)
        )
        index_bytes = self.rows * (dimensions + bits // 64 + 3) * 8
        index_blocks = math.ceil(
            max(index_bytes / BLOCK_BYTES, min(self.rows / MIN_BLOCK_ROWS, cores), 1)
        )

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_block_col: str,
            num_other_blocks: int,
        ):
            block_expr = (
                f"int(pmod(xxhash64(vec_id, vector), {num_blocks})) AS {block_col}"
            )
            replicated = df.selectExpr(
                "*",
                block_expr,
                f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
            )
            return replicated.groupBy("index_block", "query_block")

        def search_tile(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            results = (
                list(
                    _search_block(
                        entries, query_block, quantizer, k, confidence, skip_own_id
                    )
                )
                if len(entries)
                else []
            )
            empty_result = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            return pa.table(
                [np.concatenate(field) for field in zip(empty_result, *results)],
                ["query_id", "vec_id", "score"],
            )

        tiles = group_by_tile(
            self.entries, "index_block", index_blocks, "query_block", query_blocks
        ).cogroup(
            group_by_tile(
                valid_queries.frame,
                "query_block",
                query_blocks,
                "index_block",
                index_blocks,
            )
        )
        candidates = tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        candidates = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        ranked = top_rows(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Run ``BitIndex.search`` on mixed-dimension vectors, matching each query against vectors of the same dimension."""
    lengths = _filter_valid_vectors(queries, id_col, vector_col).select(
        F.size("vector")
    ).distinct().collect() or [(1,)]
    indexes = (
        BitIndex.build(df.filter(F.size(vector_col) == length), id_col, vector_col)
        for (length,) in lengths
    )
    return reduce(
        DataFrame.union,
        (index.search(queries, k, id_col, vector_col) for index in indexes),
    )


def distance_bounds(
    entries: pa.Table, queries: np.ndarray, quantizer: Quantizer, confidence: float
) -> Iterator[tuple]:
    """For each query, yield the estimated squared distance to every entry and its lower bound, using only the codes.

    The codes stay packed. A quantized query is a few bit planes, so its inner product with a code takes one AND and
    one popcount per plane and 64-bit word. The bound also accounts for the query's quantization error.
    """
    bits = quantizer.rotation.shape[1]
    shifts = np.arange(QUERY_BITS, dtype=np.uint8)
    radius = entries["radius"].to_numpy()
    cosine = entries["cosine"].to_numpy()
    words = (
        to_bytes_and_offsets(entries["code"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(radius), -1)
        .T.copy()
    )
    sign_sums = 2.0 * np.bitwise_count(words).sum(axis=0) - bits
    scale = 2 * radius / cosine / math.sqrt(bits)
    code_variance = np.maximum(1 - cosine**2, 1e-12) * bits / (bits - 1)
    for rotated in map(quantizer.rotate, queries):
        min_value = rotated.min()
        step = np.ptp(rotated) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - min_value) / step).astype(np.uint8)
        planes = np.packbits(levels >> shifts[:, None] & 1, axis=1).view(np.uint64)
        popcounts = (
            np.bitwise_count(words & plane[:, None]).sum(axis=0, dtype=np.int32)
            for plane in planes
        )
        level_sums = sum(count << shift for count, shift in zip(popcounts, shifts))
        inner_products = (
            step * (2.0 * level_sums - levels.sum()) + min_value * sign_sums
        )
        estimates = radius**2 + rotated @ rotated - scale * inner_products
        variance = (
            code_variance * (rotated @ rotated)
            + np.square(rotated - min_value - step * levels).sum()
        )
        yield estimates, estimates - confidence * scale * np.sqrt(variance)


def _search_block(
    entries: pa.Table,
    query_block: pa.Table,
    quantizer: Quantizer,
    k: int,
    confidence: float,
    skip_own_id: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    if not len(query_block):
        return
    ids = entries["vec_id"].to_numpy()
    vectors, queries = (
        _to_matrix(table["vector"].combine_chunks()) for table in (entries, query_block)
    )

    def rerank(
        rows: np.ndarray, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[ids[rows] != query_id] if skip_own_id else rows
        distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        order = np.lexsort((ids[rows], distances))
        top_k = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        return ids[rows[top_k]], distances[top_k]

    bounds = distance_bounds(entries, queries, quantizer, confidence)
    for query_id, query, (estimates, lower_bounds) in zip(
        query_block["vec_id"].to_numpy(), queries, bounds
    ):
        candidates = np.argpartition(estimates, min(3 * k, len(ids) - 1))[: 3 * k + 1]
        distances = rerank(candidates, query_id, query)[1]
        cutoff = distances[-1] ** 2 if len(distances) == k else np.inf
        neighbour_ids, distances = rerank(
            np.union1d(candidates, np.flatnonzero(lower_bounds <= cutoff)),
            query_id,
            query,
        )
        yield np.full(len(neighbour_ids), query_id), neighbour_ids, distances


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_float = df.select(vector_col).dtypes[0][1] == "array<float>"
    vector = F.col(vector_col).cast("array<float>" if is_float else "array<double>")
    vectors = df.select(
        F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")
    )
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
