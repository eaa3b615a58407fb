"""SentencePiece encoding and decoding for BPE models.

Encoding starts from single characters. Adjacent pairs that form a piece enter a priority queue, and are merged by
highest score, leftmost first, until the queue is empty. A merge cannot span two characters that are never adjacent
in any piece, so texts are split into *chunks* at those boundaries, and each distinct chunk is encoded once.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.llm.frames import limit_arrow_batches
from geopadron.llm.piece_model import BYTE, NORMAL, SPACE_MARK, PieceModel
from geopadron.llm.words import (
    to_binary_array,
    to_bytes_and_offsets,
    group_offsets,
    iter_chunks,
    positions_in_groups,
    run_lengths,
    run_starts,
    sum_per_group,
)

CACHED_CHUNKS = 100_000
# Chunks of up to this many characters use the vectorized merge, with one matrix row per chunk.
MAX_VECTORIZED_LENGTH = 32
DECODED_IDS = 1 << 18

_NO_MERGE = np.iinfo(np.int64).max
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Add or replace the ``piece_ids`` column, without BOS or EOS ids.

    With ``verify``, every batch is also encoded by the sentencepiece library, and any mismatch fails the job.
    Null and empty texts produce an empty list, and invalid UTF-8 bytes are read as U+FFFD. Each row is encoded
    whole and independently, without a shuffle, so duplicate rows are preserved and empty input stays empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(broadcast_model.value)
        reference = (
            sentencepiece.SentencePieceProcessor(
                model_proto=broadcast_model.value.content
            )
            if verify
            else None
        )
        for texts in iter_chunks(batches):
            ids = encoder.encode(texts)
            if verify and not ids.equals(
                pa.array(reference.encode(texts.to_pylist(), num_threads=1), ids.type)
            ):
                raise RuntimeError(
                    "the sentencepiece library encodes a text differently"
                )
            yield ids

    limit_arrow_batches(docs.sparkSession)
    text = F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return docs.withColumn(
        "piece_ids", F.arrow_udf(encode, "array<int>").asNondeterministic()(text)
    )


def decode_pieces(
    docs: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` text column. A null list, null id or out-of-vocabulary id produces null."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(broadcast_model.value)
        for batch in batches:
            starts = run_starts(
                group_offsets(batch.value_lengths().fill_null(0).to_numpy())[:-1]
                // DECODED_IDS
            )
            yield from map(
                decoder.decode,
                map(batch.slice, starts, run_lengths(starts, len(batch))),
            )

    return docs.withColumn(
        "decoded", F.arrow_udf(decode, "string").asNondeterministic()(ids_col)
    )


class PieceEncoder:
    """Batch encoder that caches about ``CACHED_CHUNKS`` encoded chunks between calls."""

    def __init__(self, model: PieceModel):
        vocab = list(zip(model.surfaces, model.kinds))
        piece_to_id = {
            surface.decode(): piece_id
            for piece_id, (surface, kind) in enumerate(vocab)
            if kind == NORMAL
        }
        byte_to_id = {
            surface[0]: piece_id
            for piece_id, (surface, kind) in enumerate(vocab)
            if kind == BYTE
        }
        self._model = model
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)

        # A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the vocabulary size.
        self._symbols = np.arange(len(vocab), len(vocab) + 0x110000, dtype=np.int32)
        for piece in (piece for piece in piece_to_id if len(piece) == 1):
            self._symbols[ord(piece)] = piece_to_id[piece]
        symbol_ids = piece_to_id | {
            char: int(self._symbols[ord(char)]) for char in set("".join(piece_to_id))
        }

        # Pack each merge into an int64: the score rank in the high 32 bits, the merged piece id in the low 32 bits.
        ranks = np.unique(np.negative(model.scores), return_inverse=True)[1].tolist()
        self._merges = {}
        self._may_join = np.zeros(1 << 16, bool)
        for piece, piece_id in piece_to_id.items():
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in symbol_ids and right in symbol_ids:
                    self._merges[symbol_ids[left] << 32 | symbol_ids[right]] = (
                        ranks[piece_id] << 32 | piece_id
                    )
                    self._may_join[left.encode()[-1] | right.encode()[0] << 8] = True
        self._may_join[0x8000:0xC000] = True
        self._table = _MergeTable(self._merges)
        self._chunks = pa.array([], pa.binary())
        self._chunk_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids for each text."""
        data, text_offsets = to_bytes_and_offsets(self._normalized(texts))
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._may_join.take(
            data[:-1] | data[1:].astype(np.uint16) << 8
        )
        is_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_start)

        dict_array = pa.concat_arrays(
            [self._chunks, to_binary_array(data, chunk_offsets)]
        ).dictionary_encode()
        distinct = dict_array.dictionary
        indices = dict_array.indices[len(self._chunks) :]
        packed_ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_chunks(distinct[len(self._chunks) :])]
        )
        cache_indices = (
            indices.unique()[:CACHED_CHUNKS]
            if len(distinct) > CACHED_CHUNKS
            else np.arange(len(distinct))
        )
        self._chunks, self._chunk_ids = distinct.take(cache_indices), packed_ids.take(
            cache_indices
        )

        ids, offsets = to_bytes_and_offsets(packed_ids.take(indices))
        list_offsets = offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), ids.view(np.int32)
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._model.squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                f" {SPACE_MARK}",
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        return prefixed_texts if self._model.adds_space else texts

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's ids as bytes. Merging stores a piece at its first position and -1 at the others."""
        data, offsets = to_bytes_and_offsets(chunks)
        byte_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
        symbols = self._symbols[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ]
        bounds = np.searchsorted(byte_offsets, offsets)
        lengths = np.diff(bounds)
        for length in np.unique(
            lengths[(lengths > 1) & (lengths <= MAX_VECTORIZED_LENGTH)]
        ):
            positions = bounds[:-1][lengths == length, None] + np.arange(length)
            symbols[positions] = _merge_rows(symbols[positions], self._table)
        for chunk_index in np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH):
            span = slice(bounds[chunk_index], bounds[chunk_index + 1])
            symbols[span] = _merge_chunk(symbols[span].tolist(), self._merges)

        positions = np.flatnonzero(symbols >= 0)
        is_piece = symbols[positions] < len(self._model.kinds)
        counts = np.where(
            is_piece, 1, byte_offsets[positions + 1] - byte_offsets[positions]
        )
        ids = symbols[positions].repeat(counts)
        sizes = counts[~is_piece]
        fallback_offsets = byte_offsets[positions[~is_piece]].repeat(
            sizes
        ) + positions_in_groups(sizes)
        ids[~is_piece.repeat(counts)] = self._byte_ids[data[fallback_offsets]]
        return to_binary_array(
            ids, group_offsets(counts)[np.searchsorted(positions, bounds)]
        ).cast(pa.large_binary())


class PieceDecoder:
    """Batch decoder for lists of piece ids."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array([*model.surfaces, None], pa.large_binary())
        has_space_prefix = (
            kind == NORMAL and text.startswith(b" ")
            for text, kind in zip(model.surfaces, model.kinds)
        )
        self._is_marked = np.array([*has_space_prefix, False]) & (
            model.adds_space or model.squeezes_spaces
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode ids to text, dropping the prefix space added by encoding. Each invalid UTF-8 byte becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        is_invalid = (ids < 0) | (ids >= len(self._model.kinds))
        ids = np.where(is_invalid, len(self._model.kinds), ids)
        data, offsets = to_bytes_and_offsets(self._surfaces.take(ids))
        buffer = memoryview(data)
        bounds = group_offsets(counts).tolist()
        texts = []
        # Control ids decode to nothing, but the bytes on either side must not combine into one character.
        control_offsets = offsets[1:][np.diff(offsets) == 0]
        for first, end in zip(bounds, bounds[1:]):
            start = offsets[first] + self._leading_spaces(ids[first:end])
            inner_splits = (
                control_offsets[
                    slice(*control_offsets.searchsorted([start, offsets[end]]))
                ]
                if len(control_offsets)
                else ()
            )
            splits = [start, *inner_splits, offsets[end]]
            texts.append(
                "".join(
                    str(buffer[a:b], "utf-8", "replace_each_byte")
                    for a, b in zip(splits, splits[1:])
                )
            )
        return pa.array(
            texts,
            pa.string(),
            mask=np.array(id_lists.is_null()) | (sum_per_group(is_invalid, counts) > 0),
        )

    def _leading_spaces(self, ids: np.ndarray) -> int:
        """Count prefix spaces to strip: the first piece's or, if spaces are collapsed, each one until text begins."""
        num_spaces = 0
        for piece_id in ids:
            num_spaces += int(self._is_marked[piece_id])
            is_collapsible = self._is_marked[piece_id] and self._model.squeezes_spaces
            if self._surfaces[piece_id].as_py() != (b" " if is_collapsible else b""):
                break
        return num_spaces


class _MergeTable:
    """Sparse hash table with linear probing for vectorized lookup of merges by symbol pair."""

    def __init__(self, merges: dict[int, int]):
        bits = len(merges).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        pairs, values = (
            np.fromiter(column, np.int64, len(merges))
            for column in (merges, merges.values())
        )
        order = np.argsort(self._home(pairs))
        slots = np.maximum.accumulate(
            self._home(pairs)[order] - np.arange(len(order))
        ) + np.arange(len(order))
        self._pairs, self._merges = (
            np.full((1 << bits) + len(order), sentinel) for sentinel in (-1, _NO_MERGE)
        )
        self._pairs[slots], self._merges[slots] = pairs[order], values[order]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the packed merge for each symbol pair, or ``_NO_MERGE`` if there is none."""
        pairs = left << 32 | right
        slots = self._home(pairs)
        pending = np.flatnonzero(self._pairs[slots] != pairs)
        while len(pending := pending[self._pairs[slots[pending]] >= 0]):
            slots[pending] += 1
            pending = pending[self._pairs[slots[pending]] != pairs[pending]]
        return self._merges[slots]

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * _HASH_FACTOR >> self._shift).view(np.int64)


def _merge_chunk(symbols: list[int], merges: dict[int, int]) -> list[int]:
    """Apply BPE merges to one chunk of any length in O(n log n) using a heap. Consumed positions are set to -1."""
    size, heap = len(symbols), []
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))

    def push_candidate(left: int) -> None:
        if (
            left >= 0
            and next_pos[left] < size
            and (pair := symbols[left] << 32 | symbols[next_pos[left]]) in merges
        ):
            heapq.heappush(heap, (merges[pair] >> 32, left, pair))

    for position in range(size):
        push_candidate(position)
    while heap:
        _, left, pair = heapq.heappop(heap)
        if (right := next_pos[left]) < size and symbols[left] << 32 | symbols[
            right
        ] == pair:
            symbols[left], symbols[right] = merges[pair] & 0xFFFFFFFF, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left])
            push_candidate(left)
    return symbols


def _merge_rows(rows: np.ndarray, table: _MergeTable) -> np.ndarray:
    """Vectorized ``_merge_chunk`` for equal-length chunks. Each step applies the best merge in every active row."""
    width = rows.shape[1] + 1
    # Append a -1 sentinel to each row to prevent merges across rows.
    symbols = np.c_[rows, np.full(len(rows), -1)].ravel()
    prev_pos = np.arange(-1, len(symbols))
    next_pos = np.arange(1, len(symbols) + 1)
    merges = table.look_up(symbols, np.roll(symbols, -1))
    ranks = (merges >> 32).astype(np.int32)
    active = np.arange(len(rows))
    while len(active):
        left = active * width + ranks.reshape(-1, width)[active].argmin(axis=1)
        has_merge = merges[left] != _NO_MERGE
        active, left = active[has_merge], left[has_merge]
        right = next_pos[left]
        symbols[left], symbols[right] = merges[left] & 0xFFFFFFFF, -1
        next_pos[left], prev_pos[next_pos[right]], ranks[right] = (
            next_pos[right],
            left,
            _NO_MERGE >> 32,
        )
        changed = np.concatenate([prev_pos[left], left])
        merges[changed] = table.look_up(
            symbols[changed], symbols[np.concatenate([left, next_pos[left]])]
        )
        ranks[changed] = merges[changed] >> 32
    return symbols.reshape(-1, width)[:, :-1]
