"""Parse the vocabulary of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_SYMBOL = "▁"

# Enum values for piece types and model types in SentencePiece's model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Piece types that match their own text literally.
LITERAL_PIECE_TYPES = (NORMAL, USER_DEFINED)


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in ``pieces``, ``scores`` and ``types``."""

    serialised: bytes
    kind: int
    pieces: list[str]
    scores: list[float]
    types: list[int]
    unknown_surface: str
    adds_space: bool
    trims_spaces: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. Models with pieces marked as unused are rejected."""
        serialised = Path(path).read_bytes()
        fields = list(_iter_proto_fields(serialised))
        entries = [
            dict(_iter_proto_fields(value)) for number, value in fields if number == 1
        ]
        trainer_spec, normaliser_spec = (
            dict(
                _iter_proto_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (2, 3)
        )
        model = cls(
            serialised=serialised,
            kind=trainer_spec.get(3, UNIGRAM),
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            types=[entry.get(3, NORMAL) for entry in entries],
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            adds_space=bool(normaliser_spec.get(3, True)),
            trims_spaces=bool(normaliser_spec.get(4, True)),
        )
        if model.kind not in (UNIGRAM, BPE) or UNUSED in model.types:
            raise ValueError(
                f"{path}: need a unigram or BPE model without unused pieces"
            )
        return model

    def ids_of(self, *piece_types: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece_type in enumerate(self.types)
            if piece_type in piece_types
        ]

    def byte_of(self, piece_id: int) -> int:
        """Return the value of a byte piece, which is formatted like ``<0x0A>``."""
        return int(self.pieces[piece_id][3:5], 16)


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value, shift = 0, 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
