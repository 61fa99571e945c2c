"""Hilbert curve indexing, using the algorithm of Skilling (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates in the range ``[0, 2**bits)``.

    Consecutive indices map to adjacent cells. A row's coordinates may use at most 63 bits in total.
    """
    axes = np.array(coords.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
