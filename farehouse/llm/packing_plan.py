"""Plan sequence packing from a length histogram (based on Krell et al., 2021).

Lengths are integers from 1 to the window size, and ``histogram[n]`` counts the items of length
``n``. The cost depends only on the window size, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Pattern:
    """A layout shared by ``repeats`` sequences, each with ``slots[n]`` items of length ``n``."""

    slots: dict[int, int]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[Pattern]:
    """Return packing patterns that fit the window and provide exactly one slot per item.

    Repeat counts for the combinations that exactly fill the window are fitted to the histogram with
    non-negative least squares, then rounded. Remaining items are packed greedily.
    """
    remaining, plan = histogram.astype(np.int64), []
    lengths, copies = find_exact_fit_combinations(remaining > 0)
    repeats = nonnegative_least_squares(lengths, copies, remaining.astype(float))
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        slots = Counter(np.repeat(lengths[index], copies[index]).tolist())
        plan += _allocate_patterns(remaining, slots, int(repeats[index] + 0.5))
    while remaining.any():
        plan += _allocate_patterns(
            remaining, _fill_longest_first(remaining), int(remaining.max())
        )
    return plan


def find_exact_fit_combinations(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find combinations of up to three present lengths that exactly fill the window.

    Returns the lengths and their copy counts. The shortest length may repeat 2, 4, 8 or more times,
    because short items far outnumber long ones. Unused entries have a copy count of zero.
    """
    window = len(present) - 1
    candidates = np.append(0, np.flatnonzero(present))
    short, middle = (grid.ravel() for grid in np.meshgrid(candidates[1:], candidates))
    lengths, copies = [], []
    for short_copies in 2 ** np.arange(window.bit_length()):
        long = window - short_copies * short - middle
        is_ordered = (long >= middle) & ((middle >= short) | (middle == 0))
        exact_fits = np.column_stack([short, middle, long])[
            is_ordered & np.isin(long, candidates)
        ]
        lengths.append(exact_fits)
        copies.append((exact_fits > 0) * [short_copies, 1, 1])
    return np.concatenate(lengths), np.concatenate(copies)


def nonnegative_least_squares(
    rows: np.ndarray, values: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||A @ x - target||`` (Lawson and Hanson, 1974).

    Column ``j`` of ``A`` has ``values[j]`` at indices ``rows[j]``, with duplicate indices summed.
    At most ``len(target)`` entries of ``x`` are positive, which keeps the rounding error small.
    """
    size = len(target)
    scale = max(float(target.max()), 1.0)
    target = target / scale
    x = np.empty(0)
    basis = _Basis(rows, values, size)
    unit_values = values / np.linalg.norm(values, axis=1, keepdims=True)
    for _ in range(8 * size):
        correlations = np.einsum(
            "ij,ij->i", (target - basis.combine(x))[rows], unit_values
        )
        if correlations.max(initial=0) <= _TOLERANCE or not basis.add(
            int(correlations.argmax())
        ):
            break
        x = np.append(x, 0)
        while (negative := np.flatnonzero((solution := basis.solve(target)) < 0)).size:
            steps = x[negative] / (x[negative] - solution[negative])
            leaving_idx = negative[steps.argmin()]
            x = np.delete(x + steps.min() * (solution - x), leaving_idx)
            basis.remove(leaving_idx)
        x = solution
    return np.bincount(basis.columns, x * scale, len(rows))


class _Basis:
    """Linearly independent columns of a sparse matrix and the inverse of their Gram matrix."""

    def __init__(self, rows: np.ndarray, values: np.ndarray, height: int) -> None:
        self._rows = rows
        self._values = values
        self._height = height
        self.columns = np.empty(0, np.int64)
        self._inverse = np.empty((0, 0))

    def combine(self, x: np.ndarray) -> np.ndarray:
        weighted = self._values[self.columns] * x[:, None]
        return np.bincount(
            self._rows[self.columns].ravel(), weighted.ravel(), self._height
        )

    def solve(self, target: np.ndarray) -> np.ndarray:
        products = target[self._rows[self.columns]] * self._values[self.columns]
        return self._inverse @ products.sum(axis=1)

    def add(self, column: int) -> bool:
        dense = np.bincount(self._rows[column], self._values[column], self._height)
        coefficients = self.solve(dense)
        residual_sq = np.square(dense - self.combine(coefficients)).sum()
        if residual_sq > _TOLERANCE:
            border = np.append(-coefficients, 1)
            self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
                border, border / residual_sq
            )
            self.columns = np.append(self.columns, column)
        return residual_sq > _TOLERANCE

    def remove(self, index: int) -> None:
        border = self._inverse[index]
        reduced = self._inverse - np.outer(border, border / border[index])
        self._inverse = np.delete(np.delete(reduced, index, 0), index, 1)
        self.columns = np.delete(self.columns, index)


def _allocate_patterns(
    remaining: np.ndarray, slots: dict[int, int], max_repeats: int
) -> Iterator[Pattern]:
    """Allocate ``slots`` up to ``max_repeats`` times, decrementing ``remaining`` in place."""
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in slots.items()),
    )
    for length, count in slots.items():
        remaining[length] -= repeats * count
    if repeats:
        yield Pattern(dict(slots), repeats)


def _fill_longest_first(remaining: np.ndarray) -> dict[int, int]:
    slots, capacity = {}, len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        if length <= capacity:
            slots[length] = min(int(remaining[length]), capacity // length)
            capacity -= slots[length] * length
    return slots
