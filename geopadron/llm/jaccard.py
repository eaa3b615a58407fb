"""Exact Jaccard similarity self-join of documents over their word shingles.

Identical shingle sets are deduplicated before the join. Two sets become a candidate pair only if their adaptive
prefixes (see ``shingle_index``) have the overlap required by the prefix lengths. Candidates are then verified.

A group of near-duplicates would still produce a quadratic number of pairs, so each set is first compared with one
*leader*, the most central set whose prefix overlaps its own. Sets that match their leader are already connected and
are never compared with each other when computing components. All other pairs are compared in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopadron.llm.frames import limit_arrow_batches, split_by_keys
from geopadron.llm.shingle_index import build_prefix_filter_sets, shingle_sets
from geopadron.llm.words import iter_chunks, positions_in_groups
from geopadron.scaling.components import connected_components
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.schema import unique_column_name

# Approximate token count per tile side. Each set counts as at least 256 tokens, which also caps the number of sets.
TILE_TOKENS = 1 << 17
TOKENS_PER_PRODUCT = 2_048


class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are compared with A-Z lowercased, and shingles by 64-bit hash. A text with fewer than ``width`` words
    is a single shingle. Null texts and texts without words have an empty set and match nothing. Every row counts as
    a document, including duplicate rows and rows with a null id. Only the integer id and the text are read.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError("threshold must be in (0, 1] and width at least 1")
        limit_arrow_batches(docs.sparkSession)
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        doc_id = F.col(id_col).cast("long").alias("doc_id")
        text = F.col(text_col).cast("string").alias("text")
        self._row = F.struct(doc_id, F.xxhash64(text).alias("text_hash"))
        texts = docs.select(doc_id, text)
        fingerprinted = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            partial(_compute_fingerprints, width=width),
            "doc_id long, text_hash long, fingerprint long, size long",
        )
        members = fingerprinted.selectExpr(
            "doc_id", "text_hash", "struct(fingerprint, size) AS id"
        )
        members = materialize_with_metrics(members, shingles=F.sum("id.size"))
        self._members = members.frame
        sets = materialize_with_metrics(
            build_prefix_filter_sets(
                texts,
                members.rows,
                members.metrics["shingles"] or 0,
                width,
                self._threshold,
            )
        )
        self._sets = materialize_with_metrics(
            _with_cluster(sets.frame, self._threshold)
        ).frame

    def components(self) -> DataFrame:
        """Return each row's doc_id, n_shingles, component_id (the smallest id in its component) and component_size."""
        return self._labelled().select(
            "doc_id", "n_shingles", "component_id", "component_size"
        )

    def membership(self) -> DataFrame:
        """Return each row's doc_id and class_id, the smallest id among documents with the same non-empty set."""
        with_class = skew_join(self._members, self._classes(), "id", "left")
        return with_class.select(
            "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets as (class_a, class_b, similarity), smaller class id first.

        Unlike ``components``, this is inherently quadratic in the size of a near-duplicate group.
        """
        return self._class_links().selectExpr(
            "least(class_a, class_b) AS class_a",
            "greatest(class_a, class_b) AS class_b",
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's doc_id and n_links, the number of other rows it matches. As expensive as ``links``."""
        both_directions = "inline(array(struct(a AS id, copies_b AS copies), struct(b AS id, copies_a AS copies)))"
        neighbours = (
            self._class_links()
            .selectExpr(both_directions)
            .union(self._classes().selectExpr("id", "copies - 1"))
        )
        with_counts = skew_join(
            self._members,
            neighbours.groupBy("id").agg(F.sum("copies").alias("n_links")),
            "id",
            "left",
        )
        return with_counts.selectExpr("doc_id", "coalesce(n_links, 0) AS n_links")

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id (nulls last) in each component, with all input columns.

        Rows with the same id and text are reduced to one.
        """
        key_col = unique_column_name(self._docs, "_row")
        key_counts = (
            self._labelled()
            .groupBy(F.struct("doc_id", "text_hash").alias(key_col), "stays")
            .count()
        )
        duplicate_keys = materialize_with_metrics(
            key_counts.filter("NOT stays OR count > 1")
        ).frame
        affected, unaffected = split_by_keys(
            self._docs, self._row, duplicate_keys.select(key_col)
        )
        deduped = affected.withColumn(key_col, self._row).dropDuplicates([key_col])
        return unaffected.union(
            deduped.join(duplicate_keys.filter("NOT stays"), key_col, "left_anti").drop(
                key_col
            )
        )

    def _labelled(self) -> DataFrame:
        leader_edges = self._sets.filter("family.settled").select("id", "family.leader")
        labels = connected_components(
            leader_edges.union(self._compare(spanning=True).select("a", "b"))
        )
        labelled = skew_join(
            self._members, labels.toDF("id", "component"), "id", "left"
        )
        labelled = materialize_with_metrics(
            labelled.withColumn("component", F.coalesce("component", "id"))
        ).frame
        sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
        aggregates = F.expr(f"min({sort_key}) AS first"), F.count("*").alias("records")
        groups = materialize_with_metrics(
            labelled.filter("id.size > 0")
            .groupBy("component")
            .agg(*aggregates)
            .filter("records > 1")
        )
        return skew_join(
            labelled, groups, "component", "left", groups.frame
        ).selectExpr(
            "doc_id",
            "text_hash",
            "id.size AS n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(records, 1) AS component_size",
            f"first IS NULL OR first = {sort_key} AS stays",
        )

    def _classes(self) -> DataFrame:
        non_empty = self._members.filter("id.size > 0")
        return non_empty.groupBy("id").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("copies")
        )

    def _class_links(self) -> DataFrame:
        links = materialize_with_metrics(self._compare(spanning=False)).frame
        for side in "ab":
            links = skew_join(
                links,
                self._classes().toDF(side, f"class_{side}", f"copies_{side}"),
                side,
            )
        return links

    def _compare(self, spanning: bool) -> DataFrame:
        """Return (a, b, similarity) for all links or, if ``spanning``, just enough to complete the components."""
        cells = _cells(self._sets)
        tiles = _find_candidate_cluster_pairs(
            cells, self._threshold, skip_settled=spanning
        )
        for side in "ab":
            side_cells = cells.selectExpr(
                f"family AS {side}", f"part AS part_{side}", f"sets AS sets_{side}"
            )
            tiles = tiles.withColumn(
                f"part_{side}", F.expr(f"explode(sequence(0L, parts_{side} - 1))")
            )
            tiles = tiles.join(side_cells.hint("merge"), [side, f"part_{side}"])
        tiles = tiles.filter("a != b OR part_a <= part_b")
        tiles = tiles.selectExpr(
            "sets_a", "sets_b", "a = b AND part_a = part_b AS diagonal"
        )
        id_type = "struct<fingerprint: long, size: long>"
        compare = partial(_compare_tiles, threshold=self._threshold, spanning=spanning)
        return tiles.mapInArrow(compare, f"a {id_type}, b {id_type}, similarity double")


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "text"):
        _, fingerprints, sizes = shingle_sets(batch["text"], width)
        id_fields = {"fingerprint": fingerprints.view(np.int64), "size": sizes}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **id_fields}
        )


def _meets_threshold(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check whether two sets with this overlap and total size meet the threshold, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _with_cluster(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add the cluster key ``family``: the set's ``leader`` and whether the set matches that leader (``settled``)."""
    probes = sets.selectExpr(
        "id", "centrality", "explode(slice(tokens, 1, prefix)) AS token"
    )
    most_central = F.expr("max(struct(centrality, id)) AS best")
    tokens = materialize_with_metrics(
        probes.groupBy("token")
        .agg(most_central, F.count("*").alias("records"))
        .filter("records > 1")
    )
    candidates = skew_join(probes, tokens, "token", sizes=tokens.frame)
    assignments = materialize_with_metrics(
        candidates.groupBy("id").agg(F.expr("max(best).id AS leader"))
    ).frame

    weight_map = "map_from_arrays(tokens, weights)"
    leaders = sets.selectExpr("id AS leader", f"{weight_map} AS leading")
    leaders = leaders.join(
        assignments.select("leader").distinct(), "leader", "left_semi"
    )
    with_leader = skew_join(
        sets.join(assignments, "id"),
        leaders,
        "leader",
        sizes=assignments.selectExpr("leader", "1 AS records"),
    )
    shared_weights = f"map_values(map_zip_with({weight_map}, leading, (token, own, other) -> if(own = other, own, 0)))"
    overlap = F.expr(
        f"aggregate({shared_weights}, 0L, (total, weight) -> total + weight)"
    )
    matches_leader = _meets_threshold(
        F.col("overlap"), F.expr("id.size + leader.size"), threshold
    )
    cluster = F.struct("leader", matches_leader.alias("settled")).alias("family")
    return with_leader.withColumn("overlap", overlap).select(
        cluster, "id", "tokens", "weights", "prefix", "matches"
    )


def _cells(sets: DataFrame) -> DataFrame:
    """Hash-partition each cluster into parts sized to fit ``TILE_TOKENS``, returning (family, parts, part, sets)."""
    num_parts = F.expr(
        f"ceil(sum(greatest(size(tokens), 256)) / {TILE_TOKENS}) AS parts"
    )
    large_clusters = materialize_with_metrics(
        sets.groupBy("family")
        .agg(num_parts, F.count("*").alias("records"))
        .filter("parts > 1")
    )
    with_parts = skew_join(
        sets, large_clusters, "family", "left", large_clusters.frame
    ).fillna(1, "parts")
    cells = with_parts.groupBy(
        "family", "parts", F.expr("pmod(xxhash64(id), parts) AS part")
    )
    return materialize_with_metrics(
        cells.agg(
            F.expr("collect_list(struct(id, tokens, weights, prefix, matches)) AS sets")
        )
    ).frame


def _find_candidate_cluster_pairs(
    cells: DataFrame, threshold: Fraction, skip_settled: bool
) -> DataFrame:
    """Return (a, parts_a, b, parts_b) for cluster pairs whose combined prefixes overlap enough to allow a match.

    A set's overlap with another is at most its shared weight, which bounds the size of the sets it can match. This
    length filter prunes pairs among the many pages that share a template and have a little unique text.
    """
    scaled_weight = f"aggregate(weights, 0L, (total, weight) -> total + weight) * {(1 + threshold).numerator}"
    set_bounds = f"struct(matches, id.size AS smallest, {scaled_weight} DIV {threshold.numerator} - id.size AS reach) AS own"
    sets = cells.selectExpr("family", "parts", "inline(sets)").selectExpr(
        "*", set_bounds
    )
    probes = sets.selectExpr(
        "family",
        "parts",
        "own",
        "inline(slice(arrays_zip(tokens, weights), 1, prefix))",
    )
    cluster_bounds = "struct(min(own.matches) AS matches, min(own.smallest) AS smallest, max(own.reach) AS reach)"
    probes = probes.groupBy("tokens", "weights", "family", "parts").agg(
        F.expr(cluster_bounds)
    )
    a, b = (
        probes.toDF("token", "weight", side, f"parts_{side}", f"of_{side}")
        for side in "ab"
    )
    pairs = a.join(b, ["token", "weight"]).filter(
        "a < b OR a = b AND NOT a.settled" if skip_settled else "a <= b"
    )
    pairs = pairs.filter("of_a.smallest <= of_b.reach AND of_b.smallest <= of_a.reach")
    has_min_overlap = F.expr(
        "sum(weight) >= min(least(of_a.matches, of_b.matches)) AS enough"
    )
    return (
        pairs.groupBy("a", "parts_a", "b", "parts_b")
        .agg(has_min_overlap)
        .filter("enough")
        .drop("enough")
    )


class _TileSide(NamedTuple):
    """The sets on one side of a tile, with their flattened tokens and the row index of each token's set."""

    ids: pa.Array
    sizes: np.ndarray
    matches: np.ndarray
    rows: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    in_prefix: np.ndarray


def _build_tile_side(sets: pa.StructArray) -> _TileSide:
    ids, tokens, weights, prefix, matches = sets.flatten()
    counts = tokens.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sets)), counts)
    token_fields = (
        tokens.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        positions_in_groups(counts) < prefix.to_numpy()[rows],
    )
    return _TileSide(
        ids, ids.field("size").to_numpy(), matches.to_numpy(), rows, *token_fields
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets_a, sets_b, is_diagonal in zip(
            batch["sets_a"], batch["sets_b"], batch["diagonal"].to_pylist()
        ):
            a = _build_tile_side(sets_a.values)
            b = _build_tile_side(sets_b.values)
            candidates = _compute_overlaps(
                a, a.in_prefix, b, b.in_prefix
            ) >= np.minimum.outer(a.matches, b.matches)
            candidates = np.triu(candidates, 1) if is_diagonal else candidates
            if not candidates.any():
                continue
            overlaps = _compute_overlaps(
                a, candidates.any(axis=1)[a.rows], b, candidates.any(axis=0)[b.rows]
            )
            total_sizes = np.add.outer(a.sizes, b.sizes)
            adjacency = candidates & _meets_threshold(overlaps, total_sizes, threshold)
            left, right = (
                _spanning_forest_edges(adjacency) if spanning else np.nonzero(adjacency)
            )
            similarity = overlaps[left, right] / (total_sizes - overlaps)[left, right]
            yield pa.record_batch(
                {
                    "a": a.ids.take(left),
                    "b": b.ids.take(right),
                    "similarity": similarity,
                }
            )


def _compute_overlaps(
    a: _TileSide, mask_a: np.ndarray, b: _TileSide, mask_b: np.ndarray
) -> np.ndarray:
    """Return the weighted overlap of each set in ``a`` with each in ``b``, over the tokens selected by the masks."""
    shared_tokens = np.intersect1d(a.tokens[mask_a], b.tokens[mask_b])
    overlaps = np.zeros((len(a.sizes), len(b.sizes)))
    for start in range(0, len(shared_tokens), TOKENS_PER_PRODUCT):
        tokens = shared_tokens[start : start + TOKENS_PER_PRODUCT]
        overlaps += (
            _weight_matrix(a, mask_a, tokens)
            @ np.sign(_weight_matrix(b, mask_b, tokens)).T
        )
    return overlaps.astype(np.int64)


def _weight_matrix(side: _TileSide, mask: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    columns = np.minimum(np.searchsorted(tokens, side.tokens), len(tokens) - 1)
    present = mask & (tokens[columns] == side.tokens)
    matrix = np.zeros((len(side.sizes), len(tokens)))
    matrix[side.rows[present], columns[present]] = side.weights[present]
    return matrix


def _spanning_forest_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a spanning forest. Each row keeps one edge per component it connects."""
    labels = np.arange(adjacency.shape[1])
    forest = np.zeros_like(adjacency)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(adjacency[row])
        components, first_indices = np.unique(labels[columns], return_index=True)
        forest[row, columns[first_indices]] = True
        labels[np.isin(labels, components)] = components[0]
    return np.nonzero(forest)
