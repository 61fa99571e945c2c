"""A small NumPy network that predicts a masked symbol from its left and right context.

Symbols are the cells of a square grid. The context embeddings feed one hidden layer, followed by a
hierarchical softmax that predicts the cell's row and then its column within that row. This is
exactly normalized and needs only ``2 * GRID_SIZE`` outputs instead of ``GRID_SIZE**2``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from farehouse.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

GRID_SIZE = 64
NUM_CELLS = GRID_SIZE * GRID_SIZE

_PADDING_CELL = NUM_CELLS
_EMBEDDING, _HIDDEN = 16, 32


@dataclass(frozen=True)
class WindowNetwork:
    """Weights of a network with a context window of ``reach`` symbols on each side."""

    reach: int
    layers: dict[str, np.ndarray]

    @classmethod
    def from_counts(cls, counts: np.ndarray, reach: int) -> WindowNetwork:
        """Create an untrained network that predicts each cell's relative frequency in ``counts``."""
        rng = np.random.default_rng(0)
        grid = counts.reshape(GRID_SIZE, GRID_SIZE).T + 1e-9
        input_dim = 2 * reach * _EMBEDDING
        layers = {
            "embeddings": rng.normal(0, 0.3, (NUM_CELLS + 1, _EMBEDDING)),
            "hidden": rng.normal(0, input_dim**-0.5, (_HIDDEN, input_dim)),
            "output": np.zeros((2 * GRID_SIZE, _HIDDEN)),
            "row_bias": np.log(grid.sum(axis=1) / grid.sum()),
            "column_bias": np.log(grid / grid.sum(axis=1, keepdims=True)),
        }
        return cls(
            reach, {name: array.astype(np.float32) for name, array in layers.items()}
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([array.ravel() for array in self.layers.values()])

    def with_flat(self, weights: np.ndarray) -> WindowNetwork:
        """Return a network of the same shape built from a flat weight vector."""
        split_indices = lengths_to_offsets(
            [array.size for array in self.layers.values()]
        )[1:-1]
        parts = zip(
            self.layers.items(), np.split(weights.astype(np.float32), split_indices)
        )
        return WindowNetwork(
            self.reach, {name: new.reshape(old.shape) for (name, old), new in parts}
        )

    def examples(self, texts: RaggedArray) -> np.ndarray:
        """Build one row per symbol: the target followed by its context within the same text."""
        padded, starts = texts.spaced(self.reach, _PADDING_CELL)
        offsets = [0, *range(-self.reach, 0), *range(1, self.reach + 1)]
        positions = concat_ranges(starts, texts.lengths)
        return np.column_stack([padded[positions + offset] for offset in offsets])

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the log-probability of each example's target symbol given its context."""
        _, _, logits, target_index = self._forward(examples)
        target_logits = logits[target_index]
        return (target_logits - np.log(np.exp(logits, out=logits).sum(axis=1))).sum(
            axis=0
        )

    def gradients(self, examples: np.ndarray) -> dict[str, np.ndarray]:
        """Return per-layer gradients of the mean negative log-likelihood."""
        inputs, hidden, logits, target_index = self._forward(examples)
        logit_grads = np.exp(logits, out=logits)
        logit_grads /= logit_grads.sum(axis=1, keepdims=True)
        logit_grads[target_index] -= 1
        logit_grads /= len(examples)
        output_grads = logit_grads.reshape(2 * GRID_SIZE, -1)
        hidden_grads = (self.layers["output"].T @ output_grads) * (1 - hidden * hidden)
        input_grads = hidden_grads.T @ self.layers["hidden"]
        flat_indices = examples[:, 1:, None].astype(np.int64) * _EMBEDDING + np.arange(
            _EMBEDDING
        )
        embedding_grads = np.bincount(
            flat_indices.ravel(), input_grads.ravel(), (NUM_CELLS + 1) * _EMBEDDING
        )
        return {
            "embeddings": embedding_grads.reshape(-1, _EMBEDDING).astype(np.float32),
            "hidden": hidden_grads @ inputs,
            "output": output_grads @ hidden.T,
            "row_bias": logit_grads[0].sum(axis=1),
            "column_bias": np.eye(GRID_SIZE, dtype=np.float32)[:, target_index[1][0]]
            @ logit_grads[1].T,
        }

    def _forward(
        self, examples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
        """Return inputs, hidden activations, logits (softmax, class, example) and target index."""
        row = examples[:, 0] % GRID_SIZE
        column = examples[:, 0] // GRID_SIZE
        inputs = (
            self.layers["embeddings"]
            .take(examples[:, 1:], axis=0)
            .reshape(len(examples), -1)
        )
        hidden = np.tanh(self.layers["hidden"] @ inputs.T)
        logits = (self.layers["output"] @ hidden).reshape(2, GRID_SIZE, -1)
        logits[0] += self.layers["row_bias"][:, None]
        logits[1] += self.layers["column_bias"].take(row, axis=0).T
        logits -= logits.max(axis=1, keepdims=True)
        return (
            inputs,
            hidden,
            logits,
            ([[0], [1]], np.stack([row, column]), np.arange(len(row))),
        )
