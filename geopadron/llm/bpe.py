"""Byte-level BPE encoding and decoding with a given table of merge ranks."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.llm.frames import limit_arrow_batches, with_fields
from geopadron.llm.pretokenize import Pretokenizer
from geopadron.llm.words import (
    to_binary_array,
    to_bytes_and_offsets,
    group_offsets,
    iter_chunks,
    run_lengths,
    run_starts,
    sum_per_group,
)

CACHED_PIECES = 100_000
# Longer pieces are merged individually, since vectorized merging takes one iteration per byte of the longest piece.
MAX_VECTORIZED_BYTES = 48
DECODED_ROWS = 500

_NO_RANK = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one Base64 token and its rank per line. Only the driver needs the file."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids`` and ``token_offsets``, each token's starting byte offset in the UTF-8 text.

    There are no special tokens. Null and empty texts produce no tokens, and invalid UTF-8 is replaced
    with U+FFFD. Each row is encoded in full and independently within its partition, with no shuffle.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every single byte")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(broadcast_ranks.value).encode, iter_chunks(batches))

    limit_arrow_batches(docs.sparkSession)
    encode_udf = F.arrow_udf(
        encode, "token_ids array<int>, token_offsets array<int>"
    ).asNondeterministic()
    return with_fields(
        docs, encode_udf(F.make_valid_utf8(F.col(text_col).cast("string")))
    )


def decode_tokens(
    docs: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the concatenated token bytes; null for a null list or any null or unknown id."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = _tokens_by_rank(broadcast_ranks.value)
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                yield _decode(batch.slice(start, DECODED_ROWS), vocab)

    return docs.withColumn(
        "decoded", F.arrow_udf(decode, "binary").asNondeterministic()(ids_col)
    )


class Encoder:
    """Batch BPE encoder that merges each distinct piece once and caches up to ``CACHED_PIECES`` results."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._pretokenizer = Pretokenizer()
        self._tokens = _tokens_by_rank(ranks).cast(pa.binary())
        self._lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._byte_pair_ranks = np.full((256, 256), _NO_RANK, np.int32)
        for token in (token for token in ranks if len(token) == 2):
            self._byte_pair_ranks[*token] = ranks[token]
        merge_rules = np.fromiter(_iter_merge_rules(ranks), (np.int64, 2))
        self._pairs, self._pair_ranks = merge_rules[
            np.argsort(merge_rules[:, 0])
        ].T.copy()
        self._cached_pieces = pa.array([], pa.binary())
        self._cached_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return (token_ids, token_offsets) for each text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        piece_offsets = self._pretokenizer.piece_offsets(data, text_offsets)
        packed, packed_offsets = to_bytes_and_offsets(
            self._packed_ids(to_binary_array(data, piece_offsets))
        )
        ids = packed.view(np.int32)
        list_offsets = packed_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4
        token_offsets = group_offsets(self._lengths.take(ids))[:-1] - text_offsets[
            :-1
        ].repeat(np.diff(list_offsets))
        list_arrays = [
            pa.ListArray.from_arrays(list_offsets.astype(np.int32), values)
            for values in (ids, token_offsets.astype(np.int32))
        ]
        return pa.StructArray.from_arrays(list_arrays, ["token_ids", "token_offsets"])

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as packed bytes. On overflow, the cache keeps only pieces from this batch."""
        cache_size = len(self._cached_pieces)
        dict_encoded = pa.concat_arrays(
            [self._cached_pieces, pieces]
        ).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        indices = dict_encoded.indices[cache_size:]
        ids = pa.concat_arrays(
            [
                self._cached_ids,
                self._merge(distinct_pieces[cache_size:]).cast(pa.large_binary()),
            ]
        )
        cache_indices = (
            indices.unique()[:CACHED_PIECES]
            if len(distinct_pieces) > CACHED_PIECES
            else np.arange(len(distinct_pieces))
        )
        self._cached_pieces, self._cached_ids = distinct_pieces.take(
            cache_indices
        ), ids.take(cache_indices)
        return ids.take(indices)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Run a vectorized ``merge_pairs``: each iteration merges the lowest-rank pair of every unfinished piece."""
        is_long = pc.greater(pc.binary_length(pieces), MAX_VECTORIZED_BYTES)
        # A piece in the vocabulary encodes as a single token, even if no merge sequence produces it.
        needs_fallback = pc.or_(is_long, pc.is_in(pieces, self._tokens))
        fallback_ids = [
            np.int32(merge_pairs(piece, self._ranks)).tobytes()
            for piece in pieces.filter(needs_fallback).to_pylist()
        ]

        data, offsets = to_bytes_and_offsets(pc.if_else(needs_fallback, b"", pieces))
        ids = self._byte_ids.take(data)
        piece_indices = np.arange(len(pieces)).repeat(np.diff(offsets))
        merge_ranks = np.full(len(ids), _NO_RANK)
        finished = [(piece_indices[:0], ids[:0])]
        merge_ranks[:-1] = np.where(
            piece_indices[:-1] == piece_indices[1:],
            self._byte_pair_ranks[data[:-1], data[1:]],
            _NO_RANK,
        )
        while len(ids):
            starts = run_starts(piece_indices)
            best_merges = np.minimum.reduceat(
                merge_ranks << 32 | np.arange(len(ids)), starts
            )
            can_merge = best_merges >> 32 != _NO_RANK
            left_indices = best_merges[can_merge] & 0xFFFFFFFF
            keep_mask = can_merge.repeat(run_lengths(starts, len(ids)))
            finished.append((piece_indices[~keep_mask], ids[~keep_mask]))
            ids[left_indices], keep_mask[left_indices + 1] = (
                merge_ranks[left_indices],
                False,
            )
            left_indices = np.cumsum(keep_mask)[left_indices] - 1
            ids = ids[keep_mask]
            piece_indices = piece_indices[keep_mask]
            merge_ranks = merge_ranks[keep_mask]
            for changed in (left_indices, np.maximum(left_indices - 1, 0)):
                merge_ranks[changed] = self._joined(ids, piece_indices, changed)

        piece_indices, ids = (np.concatenate(field) for field in zip(*finished))
        ordered_ids = ids[np.argsort(piece_indices, kind="stable")].astype(np.int32)
        merged = to_binary_array(
            ordered_ids,
            group_offsets(np.bincount(piece_indices, minlength=len(pieces))),
        )
        return pc.replace_with_mask(
            merged, needs_fallback, pa.array(fallback_ids, pa.binary())
        )

    def _joined(
        self, ids: np.ndarray, piece_indices: np.ndarray, left_indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each token at ``left_indices`` with the next in its piece, or ``_NO_RANK``."""
        right_indices = np.minimum(left_indices + 1, len(ids) - 1)
        pairs = ids[left_indices] << 32 | ids[right_indices]
        positions = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[positions] == pairs)
            & (piece_indices[left_indices] == piece_indices[right_indices])
            & (left_indices < right_indices)
        )
        return np.where(can_merge, self._pair_ranks[positions], _NO_RANK)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece by merging adjacent tokens, lowest rank first and leftmost on ties, until no merge applies.

    Candidate pairs are kept in a heap, so even a multi-megabyte piece takes only O(n log n) steps.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # The token starting at byte i ends at ends[i]; a value past the end of the piece marks it as merged away.
    ends = list(range(1, size + 3))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, size + 1, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end <= size]


def _iter_merge_rules(ranks: Mapping[bytes, int]) -> Iterator[tuple[int, int]]:
    """Yield (bit-packed token pair, merged rank) for every valid merge, then a sentinel that sorts last."""
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            if token[:i] in ranks and token[i:] in ranks:
                yield ranks[token[:i]] << 32 | ranks[token[i:]], rank
    yield _NO_RANK << 32, _NO_RANK


def _tokens_by_rank(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return tokens indexed by rank, with nulls for unused ranks and a trailing null sentinel."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.large_binary()
    )


def _decode(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    tokens = vocab.take(np.where((ids < 0) | (ids >= len(vocab)), len(vocab) - 1, ids))
    data, offsets = to_bytes_and_offsets(tokens)
    is_decodable = np.array(id_lists.is_valid()) & (
        sum_per_group(np.array(tokens.is_null()), counts) == 0
    )
    return pc.if_else(
        is_decodable, to_binary_array(data, offsets[group_offsets(counts)]), None
    )
