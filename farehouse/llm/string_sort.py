"""Sort fixed-length byte strings stored as the rows of a matrix."""

from __future__ import annotations

import numpy as np

from farehouse.llm.arrays import lengths_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows (Bentley and Sedgewick, 1997), using 8-byte keys.

    Each range is partitioned three ways around a pivot, and the equal partition advances to the
    next key. All active ranges are partitioned together in a few vectorized operations per step.
    """
    padded = np.ascontiguousarray(np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8))))
    keys = padded.view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        row_indices = order[concat_ranges(starts, sizes)]
        row_keys = keys[row_indices, np.repeat(depths, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], depths], sizes)
        range_offsets = lengths_to_offsets(sizes)[:-1]
        partitions = []
        for mask, depth_step in (
            (row_keys < pivots, 0),
            (row_keys == pivots, 1),
            (row_keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, range_offsets, dtype=np.int64)
            order[concat_ranges(starts, counts)] = row_indices[mask]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


def common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length in bytes of the longest common prefix of each pair of rows."""
    mismatches = left != right
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )


class SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for one or more strings."""

    def __init__(self, strings: np.ndarray) -> None:
        order = multikey_quicksort(strings)
        sorted_strings = strings[order]
        self.first = sorted_strings[0].copy()
        self.last = sorted_strings[-1].copy()
        self._ranks = np.argsort(order)
        self._shared = np.append(
            0, common_prefix(sorted_strings[:-1], sorted_strings[1:])
        )

    def classes(self, prefix_length: int, row_indices: np.ndarray) -> np.ndarray:
        """Return equivalence class ids that group the rows by their first ``prefix_length`` bytes."""
        return np.cumsum(self._shared < prefix_length)[self._ranks[row_indices]]
