"""Split texts into chunks that a SentencePiece model tokenizes independently.

A chunk is a normalised word with its leading whitespace markers. Markers are stored as spaces, which take one
byte instead of three.
"""

from dataclasses import dataclass
from io import BytesIO
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillwise.llm.common.arrays import to_binary_array, get_bytes_and_offsets

SPACE_MARKER = "▁"

# Protobuf field numbers for the model's normaliser spec and the character map nested in it.
NORMALISER_FIELD = 3
CHARACTER_RULES_FIELD = 2

# Protocol Buffers wire types.
INTEGER, BYTES = 0, 2


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)


def _read_protobuf_field(message: bytes, field_number: int) -> bytes:
    """Return a field's payload, or empty bytes if absent. Supports only varint and length-delimited wire types."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field, wire_type = divmod(_read_varint(stream), 8)
        if wire_type not in (INTEGER, BYTES):
            raise ValueError(
                f"field {field} of the model has the unexpected wire type {wire_type}"
            )
        length = _read_varint(stream)
        payload = stream.read(length) if wire_type == BYTES else b""
        if field == field_number:
            return payload
    return b""


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks. If the model only marks spaces, `normaliser` is None and SentencePiece is bypassed."""

    normaliser: SentencePieceProcessor | None

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> Self:
        rules = _read_protobuf_field(
            _read_protobuf_field(processor.serialized_model_proto(), NORMALISER_FIELD),
            CHARACTER_RULES_FIELD,
        )
        probe_text = " a  b "
        preserves_spaces = processor.normalize(probe_text) == f" {probe_text}".replace(
            " ", SPACE_MARKER
        )
        return cls(None if preserves_spaces and not rules else processor)

    def _normalise(self, text: str | None) -> str:
        if not text:
            return ""
        normalised = (
            f" {text}" if self.normaliser is None else self.normaliser.normalize(text)
        )
        return normalised.replace(SPACE_MARKER, " ")

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split a batch of texts into a flat, dictionary-encoded chunk array and return it with per-text offsets."""
        data, offsets = get_bytes_and_offsets(
            pa.array([self._normalise(text) for text in texts.to_pylist()], pa.string())
        )
        is_chunk_start = data == ord(" ")
        is_chunk_start[1:] &= ~is_chunk_start[:-1]
        is_chunk_start[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(is_chunk_start)
        chunks = to_binary_array(data, np.append(starts, len(data))).view(pa.string())
        return chunks.dictionary_encode(), np.searchsorted(starts, offsets)
