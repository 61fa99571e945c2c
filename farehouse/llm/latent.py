"""TF-IDF vectors of overlapping passages, and their leading singular vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from farehouse.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from farehouse.llm.tasks import Batches, Columns, sum_over_tasks

# Words are hashed to term ids in [1, NUM_TERMS). Term 0 is padding and has zero weight.
NUM_TERMS = 2**20

PASSAGE_WORDS = 32
_STRIDE = PASSAGE_WORDS // 2

# Pack many sparse matrix rows into each record, since Spark's per-record overhead dominates.
PACKED_ROWS_SCHEMA = "columns binary, lengths binary, scales binary"
_PACKED_TYPES = {"columns": np.int32, "lengths": np.uint8, "scales": np.float32}

_OVERSAMPLING = 16
_POWER_ITERATIONS = 1
_GATHER_BATCH_SIZE = 1024
_ROWS_AT_ONCE = 10_000
_FILES_PER_TASK = 8


@dataclass(frozen=True)
class Passages:
    """Sliding windows of words that cover each text with 50% overlap.

    Attributes:
        owners: Index of each passage's source text.
        starts: Word offset of each passage within its text.
        terms: One row per passage containing its distinct term ids, with zeros in unused slots.
    """

    owners: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, words: RaggedArray) -> Passages:
        """Split hashed texts into passages. A text with no words produces no passages."""
        counts = np.maximum(
            (words.lengths - 1) // _STRIDE, np.minimum(words.lengths, 1)
        )
        text_indices = np.repeat(np.arange(len(words)), counts)
        starts = _STRIDE * concat_ranges(0, counts)
        padded, text_offsets = term_ids(words).spaced(PASSAGE_WORDS, 0)
        windows = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)
        terms = np.sort(windows[text_offsets[text_indices] + starts], axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(text_indices, starts, terms)


def term_ids(words: RaggedArray) -> RaggedArray:
    """Map each hashed word to its term id."""
    return words.with_values(
        np.maximum(words.values.astype(np.int32) & NUM_TERMS - 1, 1)
    )


def sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each row of ``indices``."""
    total = np.zeros((len(indices), table.shape[1]), table.dtype)
    for column in indices.T:
        total += table.take(column, axis=0)
    return total


def packed_rows(columns: np.ndarray, scales: np.ndarray) -> Columns:
    """Pack column indices and scales into a ``PACKED_ROWS_SCHEMA`` record. Column 0 is padding."""
    return [[array.tobytes()] for array in _pack_arrays(columns, scales)]


def right_singular_vectors(
    rows: DataFrame, weights: np.ndarray, rank: int
) -> np.ndarray:
    """Return the leading right singular vectors of a sparse matrix ``A`` as columns.

    Uses randomized SVD (Halko et al., 2011). A random subspace is multiplied by ``A.T @ A`` a few
    times on the executors, and the resulting small matrix is decomposed on the driver.

    Args:
        rows: Rows of ``A``, either in ``packed_rows`` format or one per record, with
            ``PASSAGE_WORDS`` serialized 32-bit indices in ``columns`` and a ``scale``.
        weights: Column weights. Each entry of ``A`` is its row's scale times its column's weight.
    """
    subspace_dim = min(rank + _OVERSAMPLING, len(weights))
    sketch = np.random.default_rng(0).normal(size=(len(weights), subspace_dim))
    rows = _coalesce_partitions(rows)
    for _ in range(_POWER_ITERATIONS + 1):
        sketch = _multiply_by_gram(rows, weights, np.linalg.qr(sketch).Q)
    subspace = np.linalg.qr(sketch).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_projected_gram(rows, weights, subspace)
    )
    effective_rank = min(rank, np.count_nonzero(eigenvalues > 1e-6 * eigenvalues[-1]))
    return (subspace @ eigenvectors[:, ::-1][:, :effective_rank]).astype(np.float32)


def _pack_arrays(columns: np.ndarray, scales: np.ndarray) -> list[np.ndarray]:
    nonzero = np.flatnonzero(columns != 0)
    lengths = np.bincount(nonzero // PASSAGE_WORDS, minlength=len(columns))
    arrays = columns.take(nonzero), lengths, scales
    return [array.astype(dtype) for array, dtype in zip(arrays, _PACKED_TYPES.values())]


def _unpack_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    def decode_column(name: str) -> np.ndarray:
        return np.frombuffer(b"".join(batch[name].to_pylist()), _PACKED_TYPES[name])

    if "scale" in batch.column_names:
        return _pack_arrays(
            decode_column("columns").reshape(-1, PASSAGE_WORDS),
            np.array(batch["scale"]),
        )
    return list(map(decode_column, _PACKED_TYPES))


def _iter_row_chunks(batches: Batches) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    """Yield columns and scales in chunks of ``_ROWS_AT_ONCE`` rows, regardless of input packing."""
    pending = [np.empty(0, dtype) for dtype in _PACKED_TYPES.values()]
    for batch in batches:
        columns, lengths, scales = map(
            np.concatenate, zip(pending, _unpack_arrays(batch))
        )
        offsets = lengths_to_offsets(lengths)
        cutoff = len(lengths) - len(lengths) % _ROWS_AT_ONCE
        for start, end in pairwise(range(0, cutoff + 1, _ROWS_AT_ONCE)):
            bounds = offsets[start : end + 1]
            yield RaggedArray(
                columns[bounds[0] : bounds[-1]], bounds - bounds[0]
            ), scales[start:end]
        pending = columns[offsets[cutoff] :], lengths[cutoff:], scales[cutoff:]
    columns, lengths, scales = pending
    yield RaggedArray(columns, lengths_to_offsets(lengths)), scales


def _sum_ragged_rows(table: np.ndarray, indices: RaggedArray) -> np.ndarray:
    """Compute ``sum_rows`` for variable-length index lists, batching lists of equal length."""
    total = np.zeros((len(indices), table.shape[1]), table.dtype)
    lengths = indices.lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        row_ids = np.flatnonzero(lengths == length)
        batch_size = _GATHER_BATCH_SIZE // length + 1
        table_indices = indices.values[
            indices.offsets[row_ids] + np.arange(length)[:, None]
        ]
        for start in range(0, len(row_ids), batch_size):
            batch_slice = slice(start, start + batch_size)
            total[row_ids[batch_slice]] = table.take(
                table_indices[:, batch_slice], axis=0
            ).sum(axis=0)
    return total


def _coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to several files per task, since even a small task returns a full dense product."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        cores * (len(rows.inputFiles()) // (cores * _FILES_PER_TASK) + 1)
    )


def _broadcast_subspace(
    rows: DataFrame, weights: np.ndarray, subspace: np.ndarray
) -> Broadcast[np.ndarray]:
    return rows.sparkSession.sparkContext.broadcast(
        (weights[:, None] * subspace).astype("f4")
    )


def _project_batches(
    batches: Batches, table: np.ndarray
) -> Iterator[tuple[RaggedArray, np.ndarray, np.ndarray]]:
    """Yield each row chunk's column indices, scales and unscaled projections onto ``table``."""
    for columns, scales in _iter_row_chunks(batches):
        row_columns = columns.with_values(columns.values.astype(np.int64))
        yield row_columns, scales[:, None], _sum_ragged_rows(table, row_columns)


def _multiply_by_gram(
    rows: DataFrame, weights: np.ndarray, subspace: np.ndarray
) -> np.ndarray:
    subspace_bc = _broadcast_subspace(rows, weights, subspace)

    def multiply_rows(batches: Batches) -> np.ndarray:
        total = np.zeros(subspace_bc.value.shape)
        for row_columns, scales, projections in _project_batches(
            batches, subspace_bc.value
        ):
            projections *= np.square(scales)
            pairs = np.sort(row_columns.values << 32 | row_columns.owners)
            column_counts = np.bincount(row_columns.values, minlength=len(total))
            total += _sum_ragged_rows(
                projections,
                RaggedArray(pairs & 2**32 - 1, lengths_to_offsets(column_counts)),
            )
        return total

    product = weights[:, None] * sum_over_tasks(rows, multiply_rows, subspace.shape)
    subspace_bc.unpersist()
    return product


def _compute_projected_gram(
    rows: DataFrame, weights: np.ndarray, subspace: np.ndarray
) -> np.ndarray:
    """Compute ``subspace.T @ _multiply_by_gram(...)`` directly from the projected rows.

    This avoids building the much larger intermediate product.
    """
    subspace_bc = _broadcast_subspace(rows, weights, subspace)
    shape = (subspace.shape[1],) * 2

    def compute_partial_gram(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for _, scales, projections in _project_batches(batches, subspace_bc.value):
            projections *= scales
            total += projections.T @ projections
        return total

    product = sum_over_tasks(rows, compute_partial_gram, shape)
    subspace_bc.unpersist()
    return product
