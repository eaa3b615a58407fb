"""Build frequency-ordered shingle sets with adaptive prefixes for a prefix-filtered similarity join.

Two sets that overlap in ``o`` tokens share at least ``m`` of their first ``size - o + m`` tokens, in any fixed
order. A longer prefix costs more probes but yields fewer candidate pairs, so each set uses the length with the
lowest estimated cost (Wang, Li and Feng, 2012).

Shingles that occur in exactly the same sets, such as those of a duplicated passage, collapse into one weighted
*token*. Shingles unique to one set sort first and can never match, so they are only counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geopadron.llm.blocks import (
    BlockSchema,
    bucket_count,
    mark_first_occurrences,
    find_hot_keys,
    look_up,
    is_duplicated,
    apply_per_bucket,
    sample_rows,
)
from geopadron.llm.words import (
    distinct_per_group,
    hash_shingles,
    iter_chunks,
    run_lengths,
    run_starts,
    mix64,
    sum_per_group,
)

MAX_EXTRA_TOKENS = 8

# The set id repeats for every shingle in the set, and compresses best when stored as a single field.
_OWNER = np.dtype([("fingerprint", np.uint64), ("size", np.int32)])
_POSTINGS = BlockSchema(shingle=np.uint64, owner=np.dtype((np.void, _OWNER.itemsize)))
_TOKENS = BlockSchema(
    fingerprint=np.uint64,
    size=np.int32,
    token=np.uint64,
    frequency=np.int64,
    weight=np.int32,
)
_SETS = pa.schema(
    {
        "fingerprint": pa.int64(),
        "size": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "weights": pa.list_(pa.int32()),
        "prefix": pa.int32(),
        "matches": pa.int64(),
        "centrality": pa.float64(),
    }
)
_SETS_DDL = """fingerprint long, size long, tokens array<long>, weights array<int>, prefix int, matches long,
               centrality double"""


def shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as one flat array, plus each set's fingerprint and size."""
    shingles, _, sizes = distinct_per_group(*hash_shingles(texts, width))
    return shingles, sum_per_group(shingles, sizes), sizes


def build_prefix_filter_sets(
    docs: DataFrame, rows: int, num_shingles: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct shingle set in (doc_id, text) with enough shared shingles to reach the threshold.

    ``id`` is the set's fingerprint and size, ``tokens`` and ``weights`` describe its shared tokens, rarest first,
    ``prefix`` is the number of tokens to probe and ``matches`` is the weight a candidate must match in that prefix.
    ``centrality`` is highest for the original among its near duplicates. ``rows`` and ``num_shingles`` are corpus
    totals and only affect the data layout.
    """
    buckets = bucket_count(docs.sparkSession, num_shingles)
    sample_df, sample_step = sample_rows(docs, rows, "doc_id")
    hot_counts = find_hot_keys(
        sample_df.select("text").mapInArrow(
            partial(_iter_shingle_keys, width=width), "key long"
        )
    )
    hot_keys = hot_counts["key"].to_numpy()
    frequencies = hot_counts["hits"].to_numpy() * sample_step

    emit_postings = partial(_emit_postings, width=width, hot=hot_keys, buckets=buckets)
    build_tokens = partial(
        _build_shared_tokens, hot=hot_keys, hot_frequencies=frequencies, buckets=buckets
    )
    tokens_df = apply_per_bucket(
        docs.select("text").mapInArrow(emit_postings, _POSTINGS.schema),
        buckets,
        build_tokens,
        _TOKENS.schema,
    )
    sets_df = apply_per_bucket(
        tokens_df, buckets, partial(_build_ordered_sets, threshold=threshold), _SETS_DDL
    )
    return sets_df.selectExpr(
        "struct(fingerprint, size) AS id", "* EXCEPT (fingerprint, size)"
    )


def choose_prefix(
    weights: np.ndarray, frequencies: np.ndarray, overlap: int
) -> tuple[int, int]:
    """Return the lowest-cost prefix length for the required ``overlap``, and the weight candidates must match in it.

    A token's probe cost is the number of other sets containing it. The candidate count is bounded by those sets'
    total weight in the prefix divided by the required weight, and verifying one costs a pass over the tokens.
    """
    required_weights = np.cumsum(weights) - (weights.sum() - overlap)
    min_index = int(np.searchsorted(required_weights, 1))
    search_range = slice(min_index, min_index + MAX_EXTRA_TOKENS + 1)
    probe_costs = frequencies - 1.0
    max_candidates = (
        np.cumsum(probe_costs * weights)[search_range] / required_weights[search_range]
    )
    best_index = min_index + int(
        np.argmin(np.cumsum(probe_costs)[search_range] + max_candidates * len(weights))
    )
    return best_index + 1, int(required_weights[best_index])


def _iter_shingle_keys(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "text"):
        yield pa.record_batch(
            {"key": shingle_sets(batch["text"], width)[0].view(np.int64)}
        )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, hot: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit postings bucketed by shingle, or by set fingerprint for hot shingles. Sets are deduplicated per task."""
    seen = set()
    for batch in iter_chunks(batches, "text"):
        shingles, fingerprints, sizes = shingle_sets(batch["text"], width)
        is_new = mark_first_occurrences(seen, fingerprints, sizes)
        shingles = shingles[np.repeat(is_new, sizes)]
        posting_fingerprints = np.repeat(fingerprints, sizes * is_new)
        bucket_keys, (hot_rows, _) = shingles.copy(), look_up(shingles, hot)
        bucket_keys[hot_rows] = posting_fingerprints[hot_rows]
        set_ids = np.rec.fromarrays([fingerprints, sizes], _OWNER).view(
            _POSTINGS.fields["owner"], np.ndarray
        )
        yield _POSTINGS.pack(
            bucket_keys, buckets, shingles, set_ids.repeat(sizes * is_new)
        )


def _build_shared_tokens(
    rows: pa.Table, hot: np.ndarray, hot_frequencies: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Count sets per shingle and emit shared tokens bucketed by set. A token id hashes the sets that contain it."""
    shingles, set_ids = _POSTINGS.unpack(rows)
    fingerprints, sizes = (set_ids.view(_OWNER)[name] for name in _OWNER.names)
    keep_mask = is_duplicated(shingles)
    keep_mask[look_up(shingles, hot)[0]] = True
    (shingles, fingerprints, sizes), _ = _aggregate_by_keys(
        shingles[keep_mask], fingerprints[keep_mask], sizes[keep_mask]
    )

    starts = run_starts(shingles)
    set_counts = run_lengths(starts, len(shingles))
    tokens, frequencies = (
        sum_per_group(mix64(fingerprints + sizes.astype(np.uint64)), set_counts),
        set_counts.copy(),
    )
    # The postings of a hot shingle are spread across all buckets, so it remains a separate token.
    hot_rows, hot_key_indices = look_up(shingles[starts], hot)
    tokens[hot_rows], frequencies[hot_rows] = (
        shingles[starts[hot_rows]],
        hot_frequencies[hot_key_indices],
    )

    tokens, frequencies = np.repeat(tokens, set_counts), np.repeat(
        frequencies, set_counts
    )
    fields, weights = _aggregate_by_keys(
        *(
            field[frequencies > 1]
            for field in (fingerprints, sizes, tokens, frequencies)
        )
    )
    return _TOKENS.pack(fields[0], buckets, *fields, weights)


def _build_ordered_sets(rows: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    fingerprints, sizes, tokens, frequencies, weights = _TOKENS.unpack(rows)
    (fingerprints, sizes, frequencies, tokens), weights = _aggregate_by_keys(
        fingerprints, sizes, frequencies, tokens, weights=weights
    )
    fingerprints, tokens, starts, sets = (
        fingerprints.view(np.int64),
        tokens.view(np.int64),
        run_starts(fingerprints, sizes),
        [],
    )
    for start, length in zip(starts, run_lengths(starts, len(fingerprints))):
        span = slice(start, start + length)
        size = int(sizes[start])
        overlap = math.ceil(threshold * size)
        if weights[span].sum() >= overlap:
            prefix_length, required_weight = choose_prefix(
                weights[span], frequencies[span], overlap
            )
            centrality = _centrality_score(weights[span], frequencies[span], size)
            sets.append(
                (
                    fingerprints[start],
                    size,
                    tokens[span],
                    weights[span],
                    prefix_length,
                    required_weight,
                    centrality,
                )
            )
    return pa.RecordBatch.from_pylist(
        [dict(zip(_SETS.names, values)) for values in sets], _SETS
    )


def _centrality_score(weights: np.ndarray, frequencies: np.ndarray, size: int) -> float:
    """Score a set's centrality: shingles shared by most similar sets raise the score, and the rest lower it."""
    cumulative_weights = np.cumsum(weights)
    median_frequency = float(
        frequencies[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    )
    return (
        float(weights @ np.minimum(frequencies, median_frequency))
        - size * median_frequency / 2
    )


def _aggregate_by_keys(
    *keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group by ``keys`` and return the sorted distinct keys with each group's row count or total weight."""
    order = np.lexsort(keys[::-1])
    starts = run_starts(*(key[order] for key in keys))
    counts = run_lengths(starts, len(order))
    totals = counts if weights is None else sum_per_group(weights[order], counts)
    return [key[order[starts]] for key in keys], totals.astype(np.int32)
