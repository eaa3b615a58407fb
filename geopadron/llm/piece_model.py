"""Parse a SentencePiece model file into its pieces, scores and whitespace normalization settings."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece type enum values from the SentencePiece protobuf schema, and the whitespace marker used in pieces.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model. ``surfaces`` holds the decoded bytes for each id, and ``content`` the raw file."""

    content: bytes
    surfaces: tuple[bytes, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_space: bool
    squeezes_spaces: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. The file only needs to exist on the driver."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model. Raise ValueError if it needs more than score-based BPE with byte fallback."""
        pieces, trainer_spec, normalizer_spec = [], {}, {}
        for field_number, value in _iter_protobuf_fields(content):
            if field_number == 1:
                pieces.append(dict(_iter_protobuf_fields(value)))
            elif field_number in (2, 3):
                (trainer_spec if field_number == 2 else normalizer_spec).update(
                    _iter_protobuf_fields(value)
                )
        kinds = tuple(piece.get(3, NORMAL) for piece in pieces)
        unk_surface = trainer_spec.get(44, " ⁇ ".encode())
        surfaces = tuple(
            _surface(piece[1], kind, unk_surface) for piece, kind in zip(pieces, kinds)
        )
        requirements = {
            "be of type BPE": trainer_spec.get(3) == 2,
            "fall back to bytes": kinds.count(BYTE) == 256,
            "have no user-defined or unused pieces": set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "leave characters as they are": not normalizer_spec.get(2),
            "mark spaces before words": normalizer_spec.get(5, 1)
            and not trainer_spec.get(24)
            and surfaces.count(b" ") == 2,
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must {', '.join(unmet)}")
        scores = tuple(
            struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces
        )
        return cls(
            content,
            surfaces,
            scores,
            kinds,
            bool(normalizer_spec.get(3, 1)),
            bool(normalizer_spec.get(4, 1)),
        )


def _surface(piece: bytes, kind: int, unk_surface: bytes) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {UNKNOWN: unk_surface, CONTROL: b""}.get(
        kind, piece.replace(SPACE_MARK.encode(), b" ")
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, start = 0, offset
        while True:
            value |= (message[offset] & 127) << 7 * (offset - start)
            offset += 1
            if message[offset - 1] < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            offset += size
            yield field_number, message[offset - size : offset]
