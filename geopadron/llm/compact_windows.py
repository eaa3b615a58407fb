"""Find candidate duplicate passages using compact windows (Peng, Wang and Deng, 2023).

Under one hash function, a text's shingles form a Cartesian tree: the root is the shingle with the lowest hash
and its subtrees are the text to its left and right. A node is a *compact window*: every subsequence that lies
in its subtree and contains its shingle, the *pivot*, has that shingle as its min-hash. Only nodes at least
``span`` shingles wide are needed, about two per ``span`` shingles. Windows with the same min-hash are matched,
and where the matches of enough hash functions overlap, two subsequences are likely near-duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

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
    hash_shingles,
    group_offsets,
    iter_chunks,
    positions_in_groups,
    run_lengths,
    run_starts,
    mix64,
    sum_per_group,
)

# Multiplying by an odd number permutes 32-bit positions, which breaks ties evenly and is invertible.
_TIE_BREAKER = 0x9E3779B1
_LOW_HALF = np.uint64(0xFFFFFFFF)

_WINDOWS = BlockSchema(
    signature=np.uint64, doc=np.int64, pivot=np.int32, early=np.uint16, late=np.uint16
)
_MATCHES = BlockSchema(
    doc=np.int64,
    start=np.int32,
    starts=np.uint16,
    source=np.int64,
    shift=np.int32,
    crowded=np.bool_,
    hot=np.int32,
)


class Windows(NamedTuple):
    """Each window covers the ``span``-shingle subsequences starting ``early`` to ``late`` shingles before its pivot."""

    signature: np.ndarray
    doc: np.ndarray
    pivot: np.ndarray
    early: np.ndarray
    late: np.ndarray


class Matches(NamedTuple):
    """Subsequences starting in [start, stop) whose signature first occurs in ``source``, offset by ``shift``.

    ``crowded`` marks signatures shared by more than two windows. The first document's own
    windows are included, with that document as their source.
    """

    doc: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    source: np.ndarray
    shift: np.ndarray
    crowded: np.ndarray

    def take(self, indexer: np.ndarray) -> Matches:
        """Select matches by boolean mask or index array."""
        return Matches(*(field[indexer] for field in self))


WindowMaker = Callable[[Iterator[pa.RecordBatch]], Iterator[Windows]]


def find_wide_nodes(hashes: np.ndarray, counts: np.ndarray, span: int) -> np.ndarray:
    """Return stacked rows text, left, pivot, right for each text's Cartesian tree nodes with ``right - left >= span``.

    All trees are built together, top down, one level per iteration.
    """
    tie_breakers = positions_in_groups(counts).astype(np.uint32) * np.uint32(
        _TIE_BREAKER
    )
    keys = np.append(hashes & ~_LOW_HALF | tie_breakers, np.uint64(0))
    offsets = group_offsets(counts)
    text_idx = np.arange(len(counts))
    bounds = np.column_stack([np.zeros_like(counts), counts])
    levels = [np.zeros((4, 0), np.int64)]
    while (is_wide := bounds[:, 1] - bounds[:, 0] >= span).any():
        text_idx = text_idx[is_wide]
        bounds = bounds[is_wide]
        min_keys = np.minimum.reduceat(
            keys, (bounds + offsets[text_idx, None]).ravel()
        )[::2]
        pivots = (
            min_keys.astype(np.uint32) * np.uint32(pow(_TIE_BREAKER, -1, 1 << 32))
        ).astype(np.int64)
        levels.append(np.stack([text_idx, bounds[:, 0], pivots, bounds[:, 1]]))
        text_idx = text_idx.repeat(2)
        bounds = np.column_stack(
            [bounds[:, 0], pivots, pivots + 1, bounds[:, 1]]
        ).reshape(-1, 2)
    return np.concatenate(levels, axis=1)


def text_windows(
    batches: Iterator[pa.RecordBatch], width: int, span: int, hashes: int
) -> Iterator[Windows]:
    """Yield the compact windows of (doc_id, text) rows under each hash function, skipping duplicate rows."""
    seen = set()
    for batch in iter_chunks(batches, "text"):
        shingles, counts = hash_shingles(batch["text"], width)
        doc_ids = batch["doc_id"].to_numpy()
        is_new = mark_first_occurrences(seen, doc_ids, sum_per_group(shingles, counts))
        shingles = shingles[is_new.repeat(counts)]
        counts = counts * is_new
        offsets, windows_per_seed = group_offsets(counts), []
        for seed in mix64(np.arange(1, hashes + 1, dtype=np.uint64)):
            hash_values = mix64(shingles ^ seed)
            text_idx, left, pivot, right = find_wide_nodes(hash_values, counts, span)
            early = np.minimum(pivot - left, span - 1)
            late = np.maximum(pivot + span - right, 0)
            windows_per_seed.append(
                (
                    hash_values[offsets[text_idx] + pivot],
                    doc_ids[text_idx],
                    pivot,
                    early,
                    late,
                )
            )
        fields = [np.concatenate(field) for field in zip(*windows_per_seed)]
        # Sort by document so the ids compress well in the shuffle.
        order = np.argsort(fields[1])
        yield Windows(*(field[order] for field in fields))


def join_windows(
    df: DataFrame,
    row_count: int,
    expected_windows: float,
    make_windows: WindowMaker,
    combine: Callable[[Matches], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Match each window to the first with the same signature, then ``combine`` the matches of whole documents.

    ``df`` has ``row_count`` rows with a doc_id and yields about ``expected_windows`` windows, each built once. To avoid
    skew, a hot signature's bucket receives only each task's earliest windows, and broadcasts the first to all buckets.
    """
    buckets = bucket_count(df.sparkSession, expected_windows)
    hot = _find_hot_signatures(df, row_count, make_windows)

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_doc_ids = np.full(len(hot), np.iinfo(np.int64).max)
        for windows in make_windows(batches):
            partition_keys, (hot_rows, hot_idx) = windows.signature.copy(), look_up(
                windows.signature, hot
            )
            np.minimum.at(min_doc_ids, hot_idx, windows.doc[hot_rows])
            later_rows = hot_rows[windows.doc[hot_rows] > min_doc_ids[hot_idx]]
            partition_keys[later_rows] = mix64(windows.doc[later_rows].view(np.uint64))
            yield _WINDOWS.pack(partition_keys, buckets, *windows)

    match_bucket = partial(_match_with_first, hot=hot, buckets=buckets)
    matches_df = apply_per_bucket(
        df.mapInArrow(partition_windows, _WINDOWS.schema),
        buckets,
        match_bucket,
        _MATCHES.schema,
    )
    return apply_per_bucket(
        matches_df,
        buckets,
        lambda blocks: combine(_resolve_hot_matches(blocks, len(hot))),
        schema,
    )


def find_covered_spans(
    matches: Matches, groups: np.ndarray, min_matches: int, gap: int = 0
) -> tuple[Matches, Matches]:
    """Return the opening and closing match of each span covered by at least ``min_matches`` matches of one group.

    Spans in the same group that are at most ``gap`` apart are merged.
    """
    endpoints = np.concatenate([matches.stop, matches.start])
    events = np.lexsort((endpoints, np.tile(groups, 2)))
    is_covered = np.cumsum(np.where(events < len(groups), -1, 1)) >= min_matches
    transitions = events[np.flatnonzero(np.diff(is_covered, prepend=False))]
    opening = transitions[::2] - len(groups)
    closing = transitions[1::2]
    is_boundary = np.ones(len(opening) + 1, bool)
    exceeds_gap = matches.start[opening[1:]] - matches.stop[closing[:-1]] > gap
    is_boundary[1:-1] = exceeds_gap | (groups[opening[1:]] != groups[closing[:-1]])
    return matches.take(opening[is_boundary[:-1]]), matches.take(
        closing[is_boundary[1:]]
    )


def _find_hot_signatures(
    df: DataFrame, row_count: int, make_windows: WindowMaker
) -> np.ndarray:
    """Return the sorted signatures that are frequent in a sample. They affect only partitioning, not results."""

    def extract_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in make_windows(batches):
            yield pa.record_batch({"key": windows.signature.view(np.int64)})

    return find_hot_keys(
        sample_rows(df, row_count, "doc_id")[0].mapInArrow(
            extract_signatures, "key long"
        )
    )["key"].to_numpy()


def _match_with_first(
    blocks: pa.Table, hot: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Compute a bucket's matches, leaving hot signatures' sources unresolved. Broadcast rows have ``starts == 0``."""
    windows = Windows(*_WINDOWS.unpack(blocks))
    hot_key_id, (hot_rows, hot_idx) = np.full(len(windows.doc), -1, np.int32), look_up(
        windows.signature, hot
    )
    hot_key_id[hot_rows] = hot_idx
    candidates = np.flatnonzero((hot_key_id >= 0) | is_duplicated(windows.signature))
    candidates = candidates[
        np.lexsort(
            (
                windows.pivot[candidates],
                windows.doc[candidates],
                windows.signature[candidates],
            )
        )
    ]
    signature, doc, pivot, early, late, hot_key_id = (
        field[candidates] for field in (*windows, hot_key_id)
    )

    first_rows = run_starts(signature)
    run_sizes = run_lengths(first_rows, len(signature))
    shift = np.where(hot_key_id < 0, pivot[first_rows].repeat(run_sizes), 0) - pivot
    crowded = (hot_key_id >= 0) | (run_sizes > 2).repeat(run_sizes)

    broadcast_rows = first_rows[
        (hot_key_id[first_rows] >= 0)
        & (signature[first_rows] % np.uint64(buckets) == blocks["bucket"][0].as_py())
    ]
    match_rows = np.argsort(doc)
    broadcast_keys = np.tile(np.arange(buckets, dtype=np.uint64), len(broadcast_rows))
    output_rows = np.append(match_rows, broadcast_rows.repeat(buckets))
    fields = [
        field[output_rows]
        for field in (
            doc,
            pivot - early,
            early - late + 1,
            doc[first_rows].repeat(run_sizes),
            shift,
        )
    ]
    fields[2][len(match_rows) :] = 0
    partition_keys = np.append(mix64(doc[match_rows].view(np.uint64)), broadcast_keys)
    return _MATCHES.pack(
        partition_keys, buckets, *fields, crowded[output_rows], hot_key_id[output_rows]
    )


def _resolve_hot_matches(blocks: pa.Table, hot_count: int) -> Matches:
    """Unpack a bucket's matches, resolving each hot signature's source from its broadcast first window."""
    doc, start, num_starts, source, shift, crowded, hot_key_id = _MATCHES.unpack(blocks)
    start = start.astype(np.int64)
    shift = shift.astype(np.int64)
    broadcast_rows = np.flatnonzero(num_starts == 0)
    source_rows = np.zeros(hot_count + 1, np.int64)
    source_rows[hot_key_id[broadcast_rows]] = broadcast_rows
    is_hot = hot_key_id >= 0
    source_rows = source_rows[hot_key_id]
    source = np.where(is_hot, doc[source_rows], source)
    shift = shift - shift[source_rows] * is_hot
    return Matches(doc, start, start + num_starts, source, shift, crowded).take(
        num_starts > 0
    )
