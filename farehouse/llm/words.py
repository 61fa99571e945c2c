"""Vectorized tokenization, word hashing and shingling for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    RaggedArray,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

_SPACE = ord(" ")
_ROW_OVERHEAD_BYTES = 64


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2**18
) -> Iterator[pa.RecordBatch]:
    """Split batches into about ``size`` bytes of ``column`` each, to keep working arrays small."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        slice_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(row_sizes)[:-1] // size)
        )
        for start, end in pairwise([*slice_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and hash each token."""
    encoded_texts = to_utf8_bytes(texts)
    data = b" ".join([b"", *encoded_texts, b""]).translate(_WHITESPACE_TABLE)
    return _hash_tokens(encoded_texts, data, np.frombuffer(data, np.uint8) != _SPACE)


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Apply Unicode lowercasing, split on whitespace and punctuation, and hash each word."""
    encoded_texts = to_utf8_bytes(pc.utf8_lower(texts))
    data = b" ".join([b"", *encoded_texts, b""]).translate(_PUNCTUATION_TABLE)
    byte_values = np.frombuffer(data, np.uint8)
    token_mask = byte_values != _SPACE
    # In UTF-8, Latin-1 symbols are C2 xx; typographic spaces, dashes and quotes are E2 80 xx.
    c2_starts = np.flatnonzero(byte_values == 0xC2)
    e2_starts = np.flatnonzero(byte_values == 0xE2)
    token_mask[c2_starts[:, None] + np.arange(2)] = False
    token_mask[
        e2_starts[byte_values[e2_starts + 1] == 0x80][:, None] + np.arange(3)
    ] = False
    return _hash_tokens(encoded_texts, data, token_mask)


def build_shingle_sets(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle; one with no words yields none.
    """
    padded, starts = word_hashes.spaced(width, 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes) + padded[offset : offset + len(hashes)]
    counts = np.maximum(
        word_hashes.lengths - width + 1, np.minimum(word_hashes.lengths, 1)
    )
    return distinct(
        RaggedArray(
            mix64(hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
        )
    )


def distinct(lists: RaggedArray) -> RaggedArray:
    """Sort and deduplicate each list."""
    sorted_lists = lists.with_values(lists.values.copy())
    for values in sorted_lists:
        values.sort()
    is_first = run_start_mask(sorted_lists.values)
    is_first[lists.offsets[:-1][lists.lengths > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return RaggedArray(
        sorted_lists.values[unique_indices],
        np.searchsorted(unique_indices, lists.offsets),
    )


def _hash_tokens(
    encoded_texts: list[bytes], data: bytes, token_mask: np.ndarray
) -> RaggedArray:
    boundaries = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded_texts])
    return RaggedArray(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, text_starts)
    )
