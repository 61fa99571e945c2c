"""NumPy utilities for ragged arrays and hashing inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.typing import DTypeLike

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray], dtype: DTypeLike) -> RaggedArray:
        """Build a ragged array from a sequence of rows."""
        values = np.concatenate([np.empty(0, dtype), *rows])
        return cls(values, lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def from_bytes(cls, blobs: Iterable[bytes], dtype: DTypeLike) -> RaggedArray:
        """Deserialize the output of ``to_bytes``."""
        return cls.of([np.frombuffer(blob, dtype) for blob in blobs], dtype)

    def to_bytes(self) -> list[bytes]:
        """Serialize each row to a binary value, which Spark transfers much faster than an array."""
        return [row.tobytes() for row in self]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def spaced(self, pad_width: int, fill_value: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad before, between and after rows, returning the flat array and new start offsets."""
        starts = self.offsets[:-1] + pad_width * np.arange(1, len(self) + 1)
        padded = np.full(
            len(self.values) + pad_width * (len(self) + 1),
            fill_value,
            self.values.dtype,
        )
        padded[concat_ranges(starts, self.lengths)] = self.values
        return padded, starts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of roughly ``target_size`` values."""
    buffer, buffered_size = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_size += len(array)
        if buffered_size >= target_size:
            batch = np.concatenate(buffer)
            buffer = []
            buffered_size = 0
            yield batch
    if buffered_size:
        yield np.concatenate(buffer)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mixer for 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans can be any length."""
    chunks = sliding_uint64(data)
    hashes = mix64(
        chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_span_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTES[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mix64(tail_chunks) + offsets.astype(np.uint64)))
    return hashes
