"""Search for sources beyond a passage's earliest candidate, with no limit on the number of candidates.

A run (see ``passage_runs``) is *unresolved* while it has a word that no detected passage covers. Earlier documents
must contain both ends of a run and all but a few of its shingles, so weak matches are filtered out before any
candidate pairs are generated.

A run's *probes* are its rarest shingles or shingle pairs; a source must contain at least one. Their *postings*
(occurrences) are processed in exponentially growing tiles, earliest first, until all words are covered or the
postings are exhausted. Frequent text matches after a few comparisons, and rare text has few postings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopadron.llm.blocks import BlockSchema, bucket_count, look_up, apply_per_bucket
from geopadron.llm.frames import split_by_keys
from geopadron.llm.passage_runs import (
    PASSAGES_SCHEMA,
    PIECES_SCHEMA,
    PassageRule,
    compare_pieces,
    is_block_interior,
    build_unresolved_pieces,
)
from geopadron.llm.words import (
    to_bytes_and_offsets,
    run_lengths,
    run_starts,
    mix64,
    sum_per_group,
)
from geopadron.scaling.joins import broadcast_limit, skew_join, size_aware_join
from geopadron.scaling.lineage import MeasuredDataFrame, materialize_with_metrics
from geopadron.scaling.windows import with_window_columns, top_rows

TILE_GROWTH = 8
# Nearly every probe is resolved within this many tiles, so the first pass skips later postings.
EARLY_TILES = 4
HOLDERS_PER_CELL = 4_096

_COUNTS = BlockSchema(key=np.uint64, first=np.int64, holders=np.uint32, home=np.int32)
_PIECE_KEY = ["doc_id", "start"]
_SOURCE_KEY = ["source_id", "source_start"]


class SourceSearch:
    """Search spans (doc_id, start, shingles as 64-bit hashes) for repeated runs not covered by ``known_passages``.

    ``expected_shingles`` estimates the total shingle count of the spans. After construction, ``passages`` holds
    both the known and the newly found passages, and ``pairs`` is the number of candidate pairs compared.
    """

    def __init__(
        self,
        spans: DataFrame,
        expected_shingles: float,
        known_passages: DataFrame,
        rule: PassageRule,
    ):
        distinct_spans, duplicates = _deduplicate_spans(spans, rule)
        self.passages = known_passages.union(duplicates)
        self.pairs = 0
        self._rule = rule
        pieces = materialize_with_metrics(
            _find_unresolved_pieces(
                distinct_spans, expected_shingles, known_passages, rule
            ),
            release=True,
        )
        if not pieces.rows:
            return
        probes = pieces.frame.select(*_PIECE_KEY, F.inline("probes"))
        join_key = F.xxhash64("key", "partner")
        join_sides = probes, _find_probe_postings(
            distinct_spans, probes, rule.longest_bridge
        )
        keyed_probes, postings = (
            df.withColumn("key", join_key).drop("partner") for df in join_sides
        )
        # Keep one posting beyond the early tiles to detect which probes need a second pass.
        early_postings = top_rows(
            postings,
            ["key"],
            [*_PIECE_KEY, "offset"],
            TILE_GROWTH ** (EARLY_TILES - 1) + 1,
            "rank",
        ).drop("rank")
        unresolved = self._search(
            distinct_spans,
            pieces,
            _rank_postings(early_postings, keyed_probes),
            range(EARLY_TILES),
        )
        if unresolved is not None:
            self._search(
                distinct_spans,
                pieces,
                _rank_postings(postings, unresolved.drop("earlier")),
                count(EARLY_TILES),
            )

    def _search(
        self,
        spans: DataFrame,
        pieces: MeasuredDataFrame,
        ranked: MeasuredDataFrame,
        tiles: Iterable[int],
    ) -> DataFrame | None:
        """Search ``tiles`` in order and return the probes that remain unresolved, or None if there are none."""
        postings = ranked.frame.filter("holds = 1").selectExpr(
            "key",
            "doc_id AS source_id",
            "start AS source_start",
            "offset AS source_offset",
            "earlier AS rank",
        )
        postings = postings.withColumn(
            "tile", F.expr(f"if(rank = 0, 0, length(conv(rank, 10, {TILE_GROWTH})))")
        )
        source_tiles = postings.groupBy(*_SOURCE_KEY).agg(
            F.collect_set("tile").alias("tiles")
        )
        candidate_spans, _ = split_by_keys(
            spans, F.struct(*_PIECE_KEY), postings.select(F.struct(*_SOURCE_KEY))
        )
        sources = materialize_with_metrics(
            size_aware_join(
                candidate_spans.toDF(*_SOURCE_KEY, "source"), source_tiles, _SOURCE_KEY
            ),
            release=True,
        )
        pieces = replace(pieces, frame=pieces.frame.drop("probes"))

        probes = ranked.frame.filter("holds = 0").drop("holds")
        for tile in tiles:
            pairs = materialize_with_metrics(
                _join_candidate_sources(
                    probes,
                    replace(ranked, frame=postings.filter(F.col("tile") == tile)),
                    tile,
                )
            )
            tile_sources = replace(
                sources,
                frame=sources.frame.filter(F.array_contains("tiles", tile)).drop(
                    "tiles"
                ),
            )
            matches = materialize_with_metrics(
                _compare(pairs.frame, pieces, tile_sources, self._rule)
            )
            outermost_runs = matches.frame.selectExpr(
                "doc_id", "inline(array_distinct(array(leftmost, rightmost)))"
            )
            self.passages, self.pairs = (
                self.passages.union(outermost_runs),
                self.pairs + pairs.rows,
            )
            unresolved = materialize_with_metrics(
                _filter_unresolved_probes(
                    probes.filter(F.col("earlier") > TILE_GROWTH**tile), matches
                )
            )
            if not unresolved.rows:
                return None
            probes = unresolved.frame
        return probes


def _deduplicate_spans(
    spans: DataFrame, rule: PassageRule
) -> tuple[DataFrame, DataFrame]:
    """Return the spans with no exact duplicate in an earlier document, and the duplicates as passages."""
    hashed = spans.withColumn(
        "digest",
        F.expr("struct(xxhash64(shingles) AS hash, length(shingles) DIV 8 AS size)"),
    )
    # Spark also applies the rank limit before the shuffle, so each task emits a frequent span for only one document.
    ranked = hashed.withColumn(
        "rank", F.rank().over(Window.partitionBy("digest").orderBy("doc_id"))
    )
    distinct_spans = materialize_with_metrics(
        ranked.filter("rank = 1"), release=True
    ).frame
    first_occurrences = distinct_spans.selectExpr("digest", "doc_id AS source_id")
    duplicates = skew_join(hashed.drop("shingles"), first_occurrences, "digest").filter(
        "source_id < doc_id"
    )
    passage_exprs = (
        "doc_id",
        "start",
        f"start + digest.size + {rule.width - 1}",
        "source_id",
        "1D",
    )
    return distinct_spans.select(*_PIECE_KEY, "shingles"), duplicates.selectExpr(
        *passage_exprs
    )


def _find_unresolved_pieces(
    spans: DataFrame,
    expected_shingles: float,
    known_passages: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Compute global shingle frequencies and apply ``build_unresolved_pieces`` to all spans.

    Spans are hash-partitioned into ``home`` buckets, each of which pre-aggregates its shingles. The task that
    counts a shingle therefore receives at most one record per bucket, however many documents contain it.
    """
    num_buckets = bucket_count(spans.sparkSession, expected_shingles)
    bucketed = spans.withColumn(
        "bucket", F.expr(f"int(pmod(xxhash64(doc_id, start), {num_buckets}))")
    )

    def compute_partial_counts(rows: pa.Table) -> pa.RecordBatch:
        shingles, doc_ids = _shingles_and_docs(rows)
        order = np.argsort(shingles)
        starts = run_starts(shingles[order])
        keys = shingles[order[starts]]
        home_bucket = np.full(len(starts), rows["bucket"][0].as_py())
        aggregates = np.minimum.reduceat(doc_ids[order], starts), run_lengths(
            starts, len(order)
        )
        return _COUNTS.pack(keys, num_buckets, keys, *aggregates, home_bucket)

    def merge_counts(rows: pa.Table) -> pa.RecordBatch:
        fields = _COUNTS.unpack(rows)
        order = np.argsort(fields[0])
        keys, min_doc_ids, counts, home_bucket = (field[order] for field in fields)
        starts = run_starts(keys)
        buckets_per_key = run_lengths(starts, len(keys))
        min_doc_ids = np.minimum.reduceat(min_doc_ids, starts).repeat(buckets_per_key)
        counts = np.minimum(
            sum_per_group(counts, buckets_per_key), np.iinfo(np.uint32).max
        ).repeat(buckets_per_key)
        repeated = [
            field[counts > 1] for field in (keys, min_doc_ids, counts, home_bucket)
        ]
        return _COUNTS.pack(repeated[-1].astype(np.uint64), num_buckets, *repeated)

    def build_bucket_pieces(rows: pa.Table) -> pa.RecordBatch:
        keys, min_doc_ids, counts, _ = _COUNTS.unpack(rows)
        sort_keys = [(name, "ascending") for name in _PIECE_KEY]
        bucket_spans, cuts = (
            rows.select([*_PIECE_KEY, name]).drop_null().sort_by(sort_keys)
            for name in ("shingles", "cuts")
        )
        (shingles, doc_ids), order = _shingles_and_docs(bucket_spans), np.argsort(
            keys.view(np.int64)
        )
        repeated, key_indices = look_up(shingles, keys.view(np.int64)[order])
        frequency = np.zeros(len(shingles), np.uint32)
        earliest_doc = doc_ids.copy()
        frequency[repeated], earliest_doc[repeated] = (
            counts[order[key_indices]],
            min_doc_ids[order[key_indices]],
        )
        return build_unresolved_pieces(
            bucket_spans.append_column("cuts", cuts["cuts"]),
            frequency * (earliest_doc < doc_ids),
            earliest_doc,
            rule,
        )

    doc_cuts = known_passages.groupBy("doc_id").agg(
        F.expr("collect_set(struct(first_word, end_word)) AS cuts")
    )
    span_bounds = bucketed.selectExpr(
        "bucket",
        *_PIECE_KEY,
        f"start + length(shingles) DIV 8 + {rule.width - 1} AS stop",
    )
    overlapping_cuts = F.expr(
        "coalesce(filter(cuts, cut -> cut.end_word > start AND cut.first_word < stop), array())"
    )
    span_cuts = (
        size_aware_join(span_bounds, doc_cuts, "doc_id", "left")
        .withColumn("cuts", overlapping_cuts)
        .drop("stop")
    )
    shingle_counts = apply_per_bucket(
        apply_per_bucket(bucketed, num_buckets, compute_partial_counts, _COUNTS.schema),
        num_buckets,
        merge_counts,
        _COUNTS.schema,
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [bucketed, span_cuts, shingle_counts],
    )
    return apply_per_bucket(combined, num_buckets, build_bucket_pieces, PIECES_SCHEMA)


def _shingles_and_docs(spans: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(spans["shingles"].combine_chunks())
    return data.view(np.uint64), spans["doc_id"].to_numpy().repeat(
        np.diff(offsets) // 8
    )


def _rank_postings(postings: DataFrame, probes: DataFrame) -> MeasuredDataFrame:
    """Return probes (``holds`` = 0) and their postings (1), each with the count of ``earlier`` postings for its key."""
    matched = size_aware_join(
        postings, probes.groupBy("key").agg(F.max("doc_id").alias("latest")), "key"
    )
    eligible_postings = (
        matched.filter("doc_id < latest").drop("latest").withColumn("holds", F.lit(1))
    )
    combined = materialize_with_metrics(
        probes.withColumn("holds", F.lit(0)).unionByName(
            eligible_postings, allowMissingColumns=True
        )
    )
    counted = with_window_columns(
        combined,
        ["key"],
        ["doc_id", "holds", "start", "offset"],
        running={"earlier": "holds"},
    )
    return materialize_with_metrics(
        counted.withColumn("earlier", F.expr("earlier - holds")).filter(
            "holds = 1 OR earlier > 0"
        )
    )


def _find_probe_postings(spans: DataFrame, probes: DataFrame, reach: int) -> DataFrame:
    """Return (doc_id, start, offset, key, partner) per probe key occurrence, alone or with a partner within ``reach``."""
    single_postings, _ = split_by_keys(
        _explode_shingle_keys(spans),
        F.col("key"),
        probes.filter("key = partner").select("key"),
    )
    single_postings = single_postings.withColumn("partner", F.col("key"))
    shingle_pairs = materialize_with_metrics(
        probes.filter("key != partner")
        .groupBy("key", "partner")
        .agg(F.max("doc_id").alias("latest"))
    )
    return (
        single_postings.union(find_shingle_pair_postings(spans, shingle_pairs, reach))
        if shingle_pairs.rows
        else single_postings
    )


def find_shingle_pair_postings(
    spans: DataFrame, bridges: MeasuredDataFrame, reach: int
) -> DataFrame:
    """Return (doc_id, start, offset, key, partner) for each shingle pair occurrence in a document before ``latest``.

    ``bridges`` lists the pairs as (key, partner, latest). Each shingle is frequent on its own and only the pair is
    rare. If the pairs fit within the broadcast threshold, they are sent to the tasks, which emit only actual
    matches. Otherwise the join is on individual shingles, with at most one lookup row per shingle.
    """
    if bridges.bytes <= broadcast_limit(spans.sparkSession):
        find_pairs = partial(
            _find_shingle_pairs, bridges=bridges.frame.toArrow(), reach=reach
        )
        return spans.mapInArrow(
            find_pairs, "doc_id long, start long, offset int, key long, partner long"
        )

    endpoints = bridges.frame.selectExpr(
        "latest", "posexplode(array(key, partner)) AS (side, key)"
    )
    role_aggs = map(
        F.expr,
        ("any(side = 0) AS opens", "any(side = 1) AS closes", "max(latest) AS latest"),
    )
    key_roles = materialize_with_metrics(endpoints.groupBy("key").agg(*role_aggs))
    candidates, _ = split_by_keys(
        _explode_shingle_keys(spans), F.col("key"), key_roles.frame.select("key")
    )
    blocks = F.expr(
        f"explode(sequence(offset DIV {reach}, offset DIV {reach} + int(opens)))"
    )
    endpoint_postings = (
        size_aware_join(candidates, key_roles, "key")
        .filter("doc_id < latest")
        .withColumn("block", blocks)
    )
    neighbours = endpoint_postings.groupBy(*_PIECE_KEY, "block").agg(
        F.expr("collect_list(struct(offset, key)) FILTER (WHERE opens) AS lefts"),
        F.expr(
            f"collect_list(struct(offset, key)) FILTER (WHERE closes AND offset DIV {reach} = block) AS rights"
        ),
    )
    pairs = neighbours.filter("size(rights) > 0").selectExpr("*", "inline(lefts)")
    pairs = pairs.selectExpr("*", "inline(rights) AS (place, partner)").filter(
        f"place - offset BETWEEN 1 AND {reach}"
    )
    postings = size_aware_join(pairs, bridges, ["key", "partner"]).filter(
        "doc_id < latest"
    )
    return postings.select(*_PIECE_KEY, "offset", "key", "partner")


def _find_shingle_pairs(
    batches: Iterator[pa.RecordBatch], bridges: pa.Table, reach: int
) -> Iterator[pa.RecordBatch]:
    def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix64(left.astype(np.uint64)).view(np.int64) + right

    *endpoints, latest_doc = (
        bridges[column].to_numpy() for column in ("key", "partner", "latest")
    )
    pair_hashes, order = np.unique(hash_pair(*endpoints), return_index=True)
    left_keys, right_keys, latest_doc = *map(np.unique, endpoints), latest_doc[order]
    for batch in batches:
        keys, rows, is_interior = _flatten_shingle_keys(batch)
        doc_ids, starts = (batch[column].to_numpy() for column in _PIECE_KEY)
        left_positions, right_positions = (
            hits[~is_interior[hits]]
            for hits, _ in (look_up(keys, left_keys), look_up(keys, right_keys))
        )
        right_rows = np.full(len(keys) + reach, -1)
        right_rows[right_positions] = rows[right_positions]
        matches = []
        for distance in range(1, reach + 1):
            candidates = left_positions[
                right_rows[left_positions + distance] == rows[left_positions]
            ]
            hits, pair_indices = look_up(
                hash_pair(keys[candidates], keys[candidates + distance]), pair_hashes
            )
            matches.append(
                candidates[hits][
                    doc_ids[rows[candidates[hits]]] < latest_doc[pair_indices]
                ]
                + [[0], [distance]]
            )
        left, right = np.hstack(matches)
        offsets = (left - np.searchsorted(rows, rows[left])).astype(np.int32)
        columns = [
            doc_ids[rows[left]],
            starts[rows[left]],
            offsets,
            keys[left],
            keys[right],
        ]
        yield pa.record_batch(columns, [*_PIECE_KEY, "offset", "key", "partner"])


def _explode_shingle_keys(spans: DataFrame) -> DataFrame:
    """Return (doc_id, start, offset, key) for every shingle not in the interior of a block of one repeated word."""

    def decode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, is_interior = _flatten_shingle_keys(batch)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            key_lists = pa.ListArray.from_arrays(
                offsets, pa.array(keys, mask=is_interior)
            )
            yield batch.drop_columns("shingles").append_column("keys", key_lists)

    keyed = spans.mapInArrow(decode_keys, "doc_id long, start long, keys array<long>")
    return keyed.select(
        *_PIECE_KEY, F.posexplode("keys").alias("offset", "key")
    ).filter("key IS NOT NULL")


def _flatten_shingle_keys(
    spans: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated shingles of all spans, their row indices, and a mask of block interiors."""
    data, offsets = to_bytes_and_offsets(spans["shingles"])
    keys = data.view(np.int64)
    rows = np.arange(len(spans)).repeat(np.diff(offsets) // 8)
    return (
        keys,
        rows,
        is_block_interior(keys) & is_block_interior(np.r_[-1, rows, -1])[1:-1],
    )


def _join_candidate_sources(
    probes: DataFrame, postings: MeasuredDataFrame, tile: int
) -> DataFrame:
    """Pair each piece with its earlier candidate sources in a tile, one row per ``aligned`` offset in the source.

    To avoid skew on either side of the join, large tiles are split into cells and the probes of hot cells are salted.
    """
    min_rank = TILE_GROWTH**tile // TILE_GROWTH
    max_rank = f"least(earlier, {TILE_GROWTH**tile}) - 1"
    cells = F.expr(
        f"explode(sequence({min_rank // HOLDERS_PER_CELL}L, ({max_rank}) DIV {HOLDERS_PER_CELL}))"
    )
    postings = replace(
        postings,
        frame=postings.frame.withColumn("cell", F.expr(f"rank DIV {HOLDERS_PER_CELL}")),
    )
    joined = skew_join(
        probes.withColumn("cell", cells), postings, ["key", "cell"], many_to_many=True
    )
    return (
        joined.filter("rank < earlier")
        .selectExpr(*_PIECE_KEY, *_SOURCE_KEY, "source_offset - offset AS aligned")
        .distinct()
    )


def _compare(
    pairs: DataFrame,
    pieces: MeasuredDataFrame,
    sources: MeasuredDataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return the ``leftmost`` and ``rightmost`` repeated run of each matched piece; they cover all runs in between."""
    sizes = pairs.withColumn("records", F.lit(1))
    joined = skew_join(
        skew_join(pairs, pieces, _PIECE_KEY, sizes=sizes),
        sources,
        _SOURCE_KEY,
        sizes=sizes,
    )
    low = f"greatest(aligned - {2 * rule.drift}, 0)"
    high = f"aligned + {rule.piece_length + 2 * rule.drift}"
    slice_exprs = (
        f"substring(source, 8 * {low} + 1, 8 * ({high} - {low})) AS source",
        f"aligned - {low} AS aligned",
    )
    trimmed = joined.selectExpr(
        *_PIECE_KEY, "shingles", "runs", "source_id", *slice_exprs
    )
    run_struct = "struct(first_word, end_word, source_id, similarity)"
    return (
        trimmed.mapInArrow(
            partial(compare_pieces, rule=rule), f"start long, {PASSAGES_SCHEMA}"
        )
        .groupBy(*_PIECE_KEY)
        .agg(
            F.expr(f"min({run_struct}) AS leftmost"),
            F.expr(f"max({run_struct}) AS rightmost"),
        )
    )


def _filter_unresolved_probes(
    probes: DataFrame, matches: MeasuredDataFrame
) -> DataFrame:
    """Keep the probes whose word range is not fully covered, setting any bound that a match has reached to null."""
    remaining_bounds = {
        "first_word": F.expr("if(leftmost.first_word <= first_word, NULL, first_word)"),
        "end_word": F.expr("if(rightmost.end_word >= end_word, NULL, end_word)"),
    }
    updated = size_aware_join(probes, matches, _PIECE_KEY, "left").withColumns(
        remaining_bounds
    )
    return updated.filter("coalesce(first_word, end_word) IS NOT NULL").select(
        probes.columns
    )
