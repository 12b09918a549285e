"""Parse the vocabulary and merge rules of a SentencePiece BPE model."""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The character that represents a space inside pieces.
SPACE_MARK = "▁".encode()
# Sentinel rank for pairs that cannot merge; lower ranks merge first.
NO_MERGE_RANK = 2**30

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


class PieceModel:
    """A BPE model with byte fallback and no text normalization. Other models raise ValueError."""

    def __init__(self, model_proto: bytes):
        fields = list(_iter_protobuf_fields(model_proto))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        kinds = np.array([piece.get(_PIECE_KIND, _NORMAL) for piece in pieces])
        _check_supported(trainer, normalizer, kinds)

        self.adds_leading_space = bool(normalizer.get(_ADD_LEADING_SPACE, True))
        self.is_normal = kinds == _NORMAL
        self.is_control = kinds == _CONTROL
        self.unknown_id = int(np.argmax(kinds == _UNKNOWN))
        self.control_ids: dict[str, int] = {}
        self.byte_ids = np.zeros(256, np.int32)
        self.surfaces = [b""] * len(pieces)
        self.surfaces[self.unknown_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self.ids: dict[bytes, int] = {}
        for piece_id, (piece, kind) in enumerate(zip(pieces, kinds.tolist())):
            text = piece[_PIECE_TEXT]
            if kind == _NORMAL:
                self.surfaces[piece_id] = text.replace(SPACE_MARK, b" ")
                self.ids[self.surfaces[piece_id]] = piece_id
            elif kind == _BYTE:
                value = int(text.strip(b"<>"), 16)
                self.surfaces[piece_id], self.byte_ids[value] = bytes([value]), piece_id
            elif kind == _CONTROL:
                self.control_ids[text.decode()] = piece_id
        scores = np.array([piece.get(_PIECE_SCORE, 0.0) for piece in pieces])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._rank_of = {
            surface: ranks[piece_id] for surface, piece_id in self.ids.items()
        }

    def merge_steps(self, surface: bytes) -> Iterator[tuple[list[bytes], int]]:
        """Run naive BPE on a short text, yielding the symbols and next merge rank at each step."""
        symbols = [character.encode() for character in surface.decode()]
        while True:
            ranks = [
                self._rank_of.get(left + right, NO_MERGE_RANK)
                for left, right in pairwise(symbols)
            ]
            min_rank = min(ranks, default=NO_MERGE_RANK)
            yield symbols, min_rank
            if min_rank == NO_MERGE_RANK:
                return
            idx = ranks.index(min_rank)
            symbols = [
                *symbols[:idx],
                symbols[idx] + symbols[idx + 1],
                *symbols[idx + 2 :],
            ]


def _check_supported(trainer: dict, normalizer: dict, kinds: np.ndarray) -> None:
    requirements = {
        "be of type BPE": trainer.get(_MODEL_TYPE) == _BPE,
        "fall back on bytes": trainer.get(_BYTE_FALLBACK),
        "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
        "leave characters as they are": not normalizer.get(_CHARACTER_MAP),
        "keep repeated spaces": not normalizer.get(_SQUEEZE_SPACES, True),
        "mark spaces": normalizer.get(_MARK_SPACES, True),
        "have no user-defined or unused pieces": {*kinds}
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The SentencePiece model must {', '.join(unmet)}")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        elif wire_type == 5:
            (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
        else:
            raise ValueError("The file is not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
