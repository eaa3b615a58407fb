"""Matching criteria for repeated passages, and vectorized comparison of short passages.

A *run* is the shortest passage starting or ending at a given shingle that shares enough shingles with earlier
documents to be a repeat. A *piece* groups runs that start within ``min_words`` of each other, so any two overlap.
All pieces have the same length, so a batch of them can be processed as a matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from geopadron.llm.words import (
    to_binary_array,
    to_bytes_and_offsets,
    group_offsets,
    iter_chunks,
    run_lengths,
    run_starts,
)

PASSAGES_SCHEMA = (
    "doc_id long, first_word long, end_word long, source_id long, similarity double"
)
PIECES_SCHEMA = """doc_id long, start long, shingles binary, runs binary,
            probes array<struct<key: long, partner: long, offset: int, first_word: long, end_word: long>>"""

# Prefer single-shingle probes to a shingle pair only if they are this many times rarer than both of its shingles.
PAIR_RARITY_RATIO = 16

_RUNS_PER_BATCH = 5_000


@dataclass(frozen=True)
class PassageRule:
    """Passages of at least ``min_words`` match if their ``width``-word shingles reach the Jaccard ``threshold``.

    A repeat begins and ends with a shingle of its source. A candidate pair is verified when ``votes`` of ``hashes``
    min-hashes agree. With the defaults, this happens for every exact repeat, and with 96% probability for each
    50 words at the similarity threshold.
    """

    min_words: int = 50
    threshold: float = 0.75
    width: int = 5
    hashes: int = 6
    votes: int = 3

    def __post_init__(self):
        if not (
            1 <= self.width < self.min_words < 1 << 16
            and 0 < self.threshold <= 1 <= self.votes <= self.hashes
        ):
            raise ValueError(f"inconsistent {self}")

    @property
    def span(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.width + 1

    @property
    def longest_step(self) -> int:
        """The maximum distance between consecutive shared shingles in a passage."""
        return max(self.span // 2, 1)

    @property
    def longest_run(self) -> int:
        """The maximum number of shingles in a run."""
        return 2 * self.span

    @property
    def piece_length(self) -> int:
        """The number of shingles in a piece."""
        return self.min_words + self.longest_run - 1

    @property
    def drift(self) -> int:
        """The maximum alignment shift between a run and its source caused by inserted or deleted words."""
        return int(self.spare(self.span))

    @property
    def longest_bridge(self) -> int:
        """The maximum distance in a source between the two shingles that enclose an edit."""
        return 2 * int(self.spare(self.longest_run)) + 1 + self.drift

    def spare(self, num_shingles: int | np.ndarray) -> np.ndarray:
        """Return how many of a passage's shingles may be missing from a source of the same length."""
        return np.int64(
            num_shingles * (1 - self.threshold) / (1 + self.threshold) + 1e-9
        )


def build_unresolved_pieces(
    spans: pa.Table, frequency: np.ndarray, earliest_doc: np.ndarray, rule: PassageRule
) -> pa.RecordBatch:
    """Build ``PIECES_SCHEMA`` rows from the runs with uncovered words in ``spans`` (doc_id, start, shingles, cuts).

    ``frequency`` is each shingle's occurrence count, or 0 if no earlier document contains it; ``earliest_doc`` is
    the first document that contains it. In the output, ``runs`` lists the first and last shingle of each run, and
    each probe carries the range of uncovered words that it could resolve.
    """
    data, offsets = to_bytes_and_offsets(spans["shingles"].combine_chunks())
    shingles = data.view(np.uint64)
    counts = np.diff(offsets) // 8
    first, last, row, first_word, end_word = _find_unresolved_runs(
        spans, shingles, counts, frequency > 0, rule
    )

    cluster_starts = run_starts(
        row, np.cumsum(np.diff(first, prepend=0) >= rule.min_words)
    )
    cluster_origins = first[cluster_starts].repeat(
        run_lengths(cluster_starts, len(first))
    )
    first_runs = run_starts(
        cluster_origins, (first - cluster_origins) // rule.min_words
    )
    piece_ids = np.arange(len(first_runs)).repeat(run_lengths(first_runs, len(first)))
    origins = first[first_runs]

    frequency_keys = frequency.astype(np.uint64) << np.uint64(32) | (
        shingles >> np.uint64(32)
    ) * (frequency > 0)
    shape = (len(first_runs) + 1, rule.piece_length, rule.piece_length)
    partial_ranges = [np.zeros((3, 0), np.int64)]
    for batch_start in range(0, len(first), _RUNS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _RUNS_PER_BATCH)
        run_ids, *positions = _select_probes(
            frequency_keys, earliest_doc, first[batch_slice], last[batch_slice], rule
        )
        run_ids += batch_start
        probe_ids = np.ravel_multi_index(
            (piece_ids[run_ids], *(positions - origins[piece_ids[run_ids]])), shape
        )
        partial_ranges.append(
            _aggregate_ranges(probe_ids, first_word[run_ids], end_word[run_ids])
        )
    probe_ids, *word_ranges = _aggregate_ranges(*np.hstack(partial_ranges))
    probe_pieces, *positions = np.unravel_index(probe_ids, shape)
    fields = (
        *shingles[positions + origins[probe_pieces]].view(np.int64),
        positions[0].astype(np.int32),
        *word_ranges,
    )
    probes = pa.StructArray.from_arrays(
        fields, ["key", "partner", "offset", "first_word", "end_word"]
    )

    piece_shingles = shingles.take(
        origins[:, None] + np.arange(rule.piece_length), mode="clip"
    ).astype(np.uint32)
    runs = (np.c_[first, last] - origins[piece_ids, None]).astype(np.int32)
    bounds = np.arange(len(first_runs) + 1)
    return pa.record_batch(
        {
            "doc_id": spans["doc_id"].to_numpy()[row[first_runs]],
            "start": (spans["start"].to_numpy() - offsets[:-1] // 8)[row[first_runs]]
            + origins,
            "shingles": to_binary_array(
                piece_shingles.ravel(), bounds * rule.piece_length
            ),
            "runs": to_binary_array(
                runs.ravel(), 2 * np.append(first_runs, len(first))
            ),
            "probes": pa.ListArray.from_arrays(
                np.searchsorted(probe_pieces, bounds).astype(np.int32), probes
            ),
        }
    )


def compare_pieces(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Compare each piece with its ``source`` at offset ``aligned`` and yield the two outermost matching runs."""
    for batch in iter_chunks(batches, "source"):
        target = to_bytes_and_offsets(batch["shingles"])[0].view(np.uint32)
        data, offsets = to_bytes_and_offsets(batch["source"])
        source = data.view(np.uint64).astype(np.uint32)
        bounds = offsets // 8
        source_pos = _find_aligned_positions(
            target.reshape(len(batch), -1),
            source,
            bounds,
            batch["aligned"].to_numpy(),
            rule.drift,
        )

        data, offsets = to_bytes_and_offsets(batch["runs"])
        pair_ids = np.arange(len(batch)).repeat(np.diff(offsets) // 8)
        first, last = (
            data.view(np.int32).reshape(-1, 2).T + pair_ids * rule.piece_length
        )
        missing_before = group_offsets(source_pos < 0)
        within_tolerance = missing_before[last] - missing_before[first] <= rule.spare(
            last - first + 1
        )
        candidates = np.flatnonzero(
            (source_pos[first] >= 0) & (source_pos[last] >= 0) & within_tolerance
        )

        for pending in (candidates, candidates[np.argsort(-last[candidates])]):
            while len(pending):
                group_starts = run_starts(pair_ids[pending])
                runs = pending[group_starts]
                run_pairs = pair_ids[pending[group_starts]]
                source_range = _widen_range(
                    source_pos[first[runs]],
                    source_pos[last[runs]],
                    bounds[run_pairs],
                    bounds[run_pairs + 1],
                    rule.span,
                )
                similarity = _rowwise_jaccard(
                    target[_position_matrix(first[runs], last[runs])],
                    source[_position_matrix(*source_range)],
                )
                is_match = similarity >= rule.threshold
                yield _build_passage_batch(
                    batch,
                    first[runs[is_match]],
                    last[runs[is_match]],
                    similarity[is_match],
                    rule,
                )
                pending = np.delete(pending, group_starts)
                pending = pending[np.isin(pair_ids[pending], run_pairs[~is_match])]


def is_block_interior(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal all their neighbours along the last axis.

    In a block of one repeated word, only the two ends are useful for aligning it with another block.
    """
    is_interior = np.ones(values.shape, bool)
    is_same = values[..., 1:] == values[..., :-1]
    is_interior[..., 1:] &= is_same
    is_interior[..., :-1] &= is_same
    return is_interior


def _find_unresolved_runs(
    spans: pa.Table,
    shingles: np.ndarray,
    counts: np.ndarray,
    is_seen: np.ndarray,
    rule: PassageRule,
) -> list[np.ndarray]:
    """Return each unresolved run's first and last flat shingle index, span row and uncovered word range, in order."""
    backward = (
        len(is_seen) - 1 - _find_shortest_runs(is_seen[::-1], counts[::-1], rule)[::-1]
    )
    first, last = np.hstack(
        [
            _find_shortest_runs(is_seen, counts, rule),
            backward[:, backward[1] - backward[0] >= rule.span],
        ]
    )

    starts = spans["start"].to_numpy()
    word_counts = counts + rule.width - 1
    origins = group_offsets(word_counts)
    cuts = spans["cuts"].combine_chunks()
    cut_rows = np.arange(len(counts)).repeat(
        cuts.value_lengths().fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(origins[-1] + 1, np.int32)
    for boundary, delta in zip(cuts.flatten().flatten(), (1, -1)):
        np.add.at(
            coverage_deltas,
            origins[cut_rows]
            + np.clip(boundary.to_numpy() - starts[cut_rows], 0, word_counts[cut_rows]),
            delta,
        )
    is_uncovered = np.cumsum(coverage_deltas) == 0

    uncovered = np.flatnonzero(is_uncovered)
    uncovered_before = group_offsets(is_uncovered)
    rows = np.arange(len(counts), dtype=np.int32).repeat(counts)
    row = rows[first]
    position = first - group_offsets(counts)[rows[first]]
    low, high = (
        uncovered_before[word + row * (rule.width - 1)]
        for word in (first, last + rule.width)
    )
    # Runs inside a repeated-word block are identical, so back-to-back runs are enough to cover it.
    edges_before = group_offsets(
        ~is_block_interior(shingles) | ~is_block_interior(rows)
    )
    selected = np.flatnonzero(
        (low < high)
        & ((edges_before[last + 1] > edges_before[first]) | (position % rule.span == 0))
    )
    selected = selected[np.argsort(first[selected], kind="stable")]
    shift = (starts - origins[:-1])[row[selected]]
    return [
        first[selected],
        last[selected],
        row[selected],
        uncovered[low[selected]] + shift,
        uncovered[high[selected] - 1] + shift + 1,
    ]


def _find_shortest_runs(
    is_seen: np.ndarray, counts: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return rows (first, last) of the shortest passage from each seen shingle that ends on one and contains enough."""
    first = np.flatnonzero(is_seen)
    seen_before = group_offsets(is_seen)
    runs = []
    limit = np.minimum(
        np.cumsum(counts).repeat(counts)[first], first + rule.longest_run
    )
    for length in range(rule.span, rule.longest_run + 1):
        min_seen = length - rule.spare(length)
        is_feasible = (first + length <= limit) & (
            seen_before[limit] - seen_before[first] >= min_seen
        )
        first = first[is_feasible]
        limit = limit[is_feasible]
        is_run = is_seen[first + length - 1] & (
            seen_before[first + length] - seen_before[first] >= min_seen
        )
        runs.append(first[is_run] + [[0], [length - 1]])
        first, limit = first[~is_run], limit[~is_run]
    return np.hstack(runs)


def _select_probes(
    frequency_keys: np.ndarray,
    earliest_doc: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return rows (run, position, partner) with one column per probe; a run's source must match at least one.

    By default the probes are the run's rarest shingles, more of them than a source may be missing, or just an
    endpoint if it is among them. If the text on either side of the first edit comes from different documents, the
    probe is instead a shingle pair (a *bridge*) enclosing the edit and any adjacent shingles that a source may be
    missing. Frequent passages that are merely concatenated have no earlier occurrence of this pair.
    """
    runs = np.arange(len(first))
    lengths = last - first + 1
    run_keys = frequency_keys[_position_matrix(first, last)]
    columns = np.arange(run_keys.shape[1])
    sentinel = np.iinfo(np.uint64).max
    is_unseen = run_keys == 0
    is_edge = ~is_block_interior(run_keys)
    # Jaccard similarity is set-based, so duplicate shingles within a run count once.
    sorted_keys = np.sort(run_keys)
    sorted_keys[:, 1:][
        (sorted_keys[:, 1:] == sorted_keys[:, :-1]) & (sorted_keys[:, 1:] > 0)
    ] = sentinel
    max_missing = rule.spare((sorted_keys < sentinel).sum(axis=1))
    cutoff = np.sort(sorted_keys)[runs, max_missing]
    slack = max_missing - is_unseen.sum(axis=1)

    endpoint = np.where(
        frequency_keys[first] <= frequency_keys[last],
        is_edge.argmax(axis=1),
        (is_edge * columns).argmax(axis=1),
    )
    use_endpoint = frequency_keys[first + endpoint] <= cutoff
    cutoff = np.minimum(frequency_keys[first + endpoint], cutoff)
    is_selected = np.where(
        use_endpoint[:, None],
        columns == endpoint[:, None],
        is_edge & ~is_unseen & (run_keys <= cutoff[:, None]),
    )

    gap_start = is_unseen.argmax(axis=1)
    gap_stop = (~is_unseen & (columns > gap_start[:, None])).argmax(axis=1)
    left, right = (
        first + np.clip(offset, 0, lengths - 1)
        for offset in (gap_start - 1 - slack, gap_stop + slack)
    )
    rarer_key = np.minimum(frequency_keys[left], frequency_keys[right])
    is_source_boundary = (
        (gap_start > 0)
        & (slack >= 0)
        & (rarer_key > 0)
        & (earliest_doc[left] != earliest_doc[right])
    )
    use_pair = (
        is_source_boundary
        & (earliest_doc[first] != earliest_doc[last])
        & (cutoff > rarer_key // np.uint64(PAIR_RARITY_RATIO))
    )
    run, column = np.nonzero(is_selected & ((slack >= 0) & ~use_pair)[:, None])
    return np.hstack(
        [
            (run, first[run] + column, first[run] + column),
            np.stack([runs, left, right])[:, use_pair],
        ]
    )


def _aggregate_ranges(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return three rows: the sorted distinct keys, and the minimum ``low`` and maximum ``high`` for each."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    bounds = np.minimum.reduceat(low[order], starts), np.maximum.reduceat(
        high[order], starts
    )
    return np.stack([keys[order[starts]], *bounds])


def _find_aligned_positions(
    target: np.ndarray,
    source: np.ndarray,
    bounds: np.ndarray,
    aligned: np.ndarray,
    drift: int,
):
    """Return each target shingle's source position within ``drift`` of its aligned position, or -1 if not found."""
    length = target.shape[1]
    band = (bounds[:-1] + aligned)[:, None] + np.arange(-drift, length + drift)
    band = np.clip(band, bounds[:-1, None], bounds[1:, None] - 1).astype(np.int32)
    band_shingles = source[band]
    source_pos = np.full(target.shape, -1, np.int32)
    for shift in sorted(range(-drift, drift + 1), key=abs, reverse=True):
        columns = slice(drift + shift, drift + shift + length)
        np.copyto(
            source_pos, band[:, columns], where=target == band_shingles[:, columns]
        )
    return source_pos.ravel()


def _widen_range(
    pos_a: np.ndarray, pos_b: np.ndarray, start: np.ndarray, stop: np.ndarray, span: int
) -> tuple:
    """Return the (first, last) range between two positions, widened to ``span`` shingles within [start, stop)."""
    first = np.minimum(pos_a, pos_b)
    last = np.minimum(np.maximum(np.maximum(pos_a, pos_b), first + span - 1), stop - 1)
    return np.maximum(np.minimum(first, last - span + 1), start), last


def _position_matrix(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return one row of positions per [first, last] range, padding shorter rows with their last position."""
    return np.minimum(
        first[:, None] + np.arange((last - first).max() + 1), last[:, None]
    )


def _rowwise_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity between corresponding rows of ``left`` and ``right``."""
    left_size, right_size, union_size = (
        1 + np.count_nonzero(np.diff(np.sort(rows)), 1)
        for rows in (left, right, np.c_[left, right])
    )
    return (left_size + right_size - union_size) / union_size


def _build_passage_batch(
    batch: pa.RecordBatch,
    first: np.ndarray,
    last: np.ndarray,
    similarity: np.ndarray,
    rule: PassageRule,
):
    pair_ids, offset = np.divmod(first, rule.piece_length)
    start, doc_id, source_id = (
        batch[name].to_numpy()[pair_ids] for name in ("start", "doc_id", "source_id")
    )
    word_ranges = {
        "first_word": start + offset,
        "end_word": start + offset + last - first + rule.width,
    }
    return pa.record_batch(
        {
            "start": start,
            "doc_id": doc_id,
            **word_ranges,
            "source_id": source_id,
            "similarity": similarity,
        }
    )
