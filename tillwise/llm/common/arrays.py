"""Vectorised NumPy helpers for tokenising text batches and computing 64-bit word and window hashes."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEWLINE = 0x0A

# Odd multipliers: the 64-bit golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each segment of `values`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    array = array.cast(pa.large_binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of bytes in an inclusive range. Bytes below `low` wrap around, so one comparison is enough."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data + between(data, "A", "Z") * np.uint8(0x20)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> 30) * MIX_A
    values ^= values >> 27
    values *= MIX_B
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = ends - starts
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN
    )
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    block_idx = concat_ranges(1, n_extra_blocks)
    block_starts = starts[span_idx] + 8 * block_idx
    block_hashes = mix64(
        blocks[block_starts]
        & LOW_BYTE_MASKS[np.minimum(ends[span_idx] - block_starts, 8)]
    )
    np.add.at(hashes, span_idx, mix64(block_hashes + block_idx.astype(np.uint64)))
    return hashes


def hash_values(array: pa.Array) -> np.ndarray:
    """Hash each value of a string or binary array without nulls."""
    data, offsets = get_bytes_and_offsets(array)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)


@dataclass(frozen=True)
class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any range of a hash sequence in constant time."""

    values: np.ndarray

    @cached_property
    def _powers_and_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.full(len(self.values), GOLDEN).cumprod()
        return powers, np.append(np.uint64(0), (self.values * powers).cumsum())

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each range, normalising to a common starting power so the result is independent of position."""
        powers, prefix_sums = self._powers_and_sums
        inverse_power = np.uint64(pow(int(GOLDEN), -len(powers), 1 << 64))
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts])
            * powers[::-1][starts]
            * inverse_power
        )


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a text batch, such as words. The spans of text `i` start at index `bounds[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return sizes_to_parent_indices(self.counts)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return hash_spans(data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` spans that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


@dataclass(frozen=True)
class TextBatch:
    """The UTF-8 bytes of a batch of texts, each terminated by a newline. Nulls are treated as empty strings."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        return cls(
            *get_bytes_and_offsets(
                pc.binary_join_element_wise(
                    texts.cast(pa.string()).fill_null(""), "", "\n"
                )
            )
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(edges[::2].copy(), edges[1::2].copy())

    def words(self) -> Spans:
        """Split the texts into word spans on ASCII whitespace."""
        return self.runs(~is_space(self.data))

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == NEWLINE)
        return self.spans(np.append(0, ends[:-1] + 1), ends)

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """Count the bytes selected by the `chosen` mask in each text."""
        return np.add.reduceat(
            chosen.view(np.uint8), self.bounds[:-1], dtype=np.int32
        ).astype(np.int64)
