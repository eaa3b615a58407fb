"""Vectorised word tokenisation and shingling, using NumPy views of Arrow buffers.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Concatenated text bytes, the start and end offset of each word, and the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def iter_chunks(
    batches: Iterable, column: str | None = None, limit: int = CHUNK_BYTES
) -> Iterator:
    """Yield slices of about ``limit`` bytes from Arrow arrays, or batches sized by ``column``; no value is split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column] if column else batch).fill_null(0).to_numpy()
        )
        starts = run_starts((np.cumsum(sizes) - sizes) // limit)
        for start, length in zip(starts, run_lengths(starts, len(batch))):
            yield batch.slice(start, length)
        release_memory()


def release_memory() -> None:
    """Release unused allocator memory to the operating system.

    Python workers are reused across tasks, so the Arrow and NumPy allocators would otherwise each retain
    their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Find the word boundaries in each text."""
    data, offsets = to_bytes_and_offsets(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return TokenizedTexts(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def hash_words(tokens: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash of each word, lower-casing A-Z and reading eight bytes at a time."""
    lowercased = np.zeros(len(tokens.data) + 8, np.uint8)
    lowercased[:-8] = tokens.data | (tokens.data - np.uint8(65) < 26) * np.uint8(32)
    uint64_view = np.ndarray(len(tokens.data) + 1, "<u8", lowercased, strides=1)
    chunk_counts = (tokens.ends - tokens.starts + 7) >> 3
    chunk_starts = np.repeat(tokens.starts, chunk_counts) + 8 * positions_in_groups(
        chunk_counts
    )
    remaining_bytes = np.repeat(tokens.ends, chunk_counts) - chunk_starts
    values = uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return sum_per_group(
        mix64(values + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO), chunk_counts
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, and the shingle count of each text.

    A text shorter than ``width`` words yields one shingle; a text with no words yields none.
    """
    tokens = tokenize(texts)
    padded_starts = group_offsets(tokens.counts + width - 1)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[
        np.repeat(padded_starts[:-1], tokens.counts)
        + positions_in_groups(tokens.counts)
    ] = hash_words(tokens)
    counts = np.maximum(tokens.counts - width + 1, tokens.counts > 0)
    return (
        hash_ngrams(padded, width)[
            np.repeat(padded_starts[:-1], counts) + positions_in_groups(counts)
        ],
        counts,
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def distinct_per_group(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (distinct values, frequencies, distinct count per group) for consecutive groups of the given sizes."""
    values = values.copy()
    offsets = group_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return (
        values[first_indices[:-1]],
        np.diff(first_indices),
        np.diff(np.searchsorted(first_indices, offsets)),
    )


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given sizes."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def sum_per_group(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum integers over consecutive groups of the given sizes; uint64 hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[group_offsets(counts)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column changes value, including the first index."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the lengths of the runs beginning at ``starts`` in an array of ``total_length`` elements."""
    return np.diff(starts, append=total_length)
