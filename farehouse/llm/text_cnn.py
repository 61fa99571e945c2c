"""A convolutional text classifier in NumPy, based on Kim (2014).

Hashed word embeddings are convolved with filters of several widths, max-pooled over the whole text
and fed to a logistic output. Each embedding is a learned vector with the word's log-odds ratio for
label 1 (``evidence``) added to one coordinate, so a few dozen training examples are enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farehouse.llm.adam import Adam
from farehouse.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

# Word ids are in [1, NUM_WORD_IDS); 0 is reserved for padding.
NUM_WORD_IDS = 2**21

_NUM_EMBEDDINGS = 2**16
_EMBEDDING_DIM = 16
_KERNEL_WIDTHS = np.repeat([1, 2, 3], _EMBEDDING_DIM)
_MAX_KERNEL_WIDTH = int(_KERNEL_WIDTHS.max())
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * _EMBEDDING_DIM)
    < _KERNEL_WIDTHS[:, None] * _EMBEDDING_DIM
)
_EXAMPLES_PER_LABEL = 16
_WINDOWS_AT_ONCE = 2**13

# Log-likelihood ratio at which a word's association with a label is considered significant.
_SIGNIFICANCE_THRESHOLD = 7.0


def compute_word_log_odds(holders: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return each word's smoothed log-odds ratio for label 1, shrunk towards 0 if not significant.

    Args:
        holders: Document frequencies, with one row per word and columns for labels 0 and 1.
        positive_rate: Fraction of all texts with label 1.
    """
    prior = np.array([1 - positive_rate, positive_rate])
    seen = np.flatnonzero(holders[:, 1] > 0)
    counts = holders[seen]
    expected = counts.sum(axis=1, keepdims=True) * prior
    llr = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    log_freqs = np.log(counts / prior + 2)
    log_odds = np.zeros(len(holders), np.float32)
    log_odds[seen] = np.maximum(log_freqs[:, 1] - log_freqs[:, 0], 0) * _sigmoid(
        llr - _SIGNIFICANCE_THRESHOLD
    )
    return log_odds


@dataclass
class TextCnn:
    """A text CNN with per-word log-odds, embedding vectors and layer weights."""

    evidence: np.ndarray
    vectors: np.ndarray
    layers: dict[str, np.ndarray]

    @classmethod
    def constant(cls, score: float) -> TextCnn:
        """Create a constant-score network whose width-1 filters pass the log-odds through."""
        rng = np.random.default_rng(0)
        filters = rng.normal(0, 0.05, _KERNEL_MASK.shape) * _KERNEL_MASK
        filters[:_EMBEDDING_DIM] = np.eye(
            _EMBEDDING_DIM, _MAX_KERNEL_WIDTH * _EMBEDDING_DIM
        )
        layers = {
            "filters": filters,
            "biases": np.where(_KERNEL_WIDTHS == 1, -1.0, 0.0),
            "output": np.zeros(len(_KERNEL_WIDTHS)),
            "offset": np.log([(score + 1e-9) / (1 - score + 1e-9)]),
        }
        vectors = rng.normal(0, 0.01, (_NUM_EMBEDDINGS, _EMBEDDING_DIM)).astype(
            np.float32
        )
        layers = {name: array.astype(np.float32) for name, array in layers.items()}
        return cls(np.zeros(NUM_WORD_IDS, np.float32), vectors, layers)

    def fit(
        self,
        texts: RaggedArray,
        log_odds: RaggedArray,
        labels: np.ndarray,
        positive_rate: float,
        steps: int,
    ) -> None:
        """Train on class-balanced batches, then correct the output bias for ``positive_rate``."""
        rng = np.random.default_rng(0)
        optimizer = Adam(self.layers)
        rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        self.layers["output"][:] = np.where(_KERNEL_WIDTHS == 1, 0.5, 0.0)
        self.layers["offset"][:] = -2
        for step in range(steps):
            batch_rows = np.concatenate(
                [rng.choice(rows, _EXAMPLES_PER_LABEL) for rows in rows_by_label]
            )
            batch_texts = RaggedArray.of([texts[row] for row in batch_rows], np.int32)
            batch_log_odds = np.concatenate([log_odds[row] for row in batch_rows])
            layer_grads, vector_ids, vector_grads = self.gradients(
                batch_texts, batch_log_odds, labels[batch_rows]
            )
            lr_scale = 1 - step / steps
            optimizer.step(layer_grads, 0.01 * lr_scale)
            np.subtract.at(self.vectors, vector_ids, 0.5 * lr_scale * vector_grads)
        self.layers["offset"] += np.log(positive_rate / (1 - positive_rate))

    def scores(
        self, texts: RaggedArray, log_odds: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's probability of label 1. ``log_odds`` overrides the stored values."""
        ids, padded_log_odds, starts, offsets = self._laid_out(texts, log_odds)
        pooled = np.full((len(texts), len(_KERNEL_WIDTHS)), -np.inf, np.float32)
        for chunk_start in range(0, len(starts), _WINDOWS_AT_ONCE):
            chunk = starts[chunk_start : chunk_start + _WINDOWS_AT_ONCE]
            responses = (
                self.layers["filters"] @ self._windows(ids, padded_log_odds, chunk).T
            )
            low, high = np.searchsorted(
                offsets, [chunk_start, chunk_start + len(chunk) - 1], "right"
            )
            text_starts = np.maximum(offsets[low - 1 : high] - chunk_start, 0)
            chunk_max = np.maximum.reduceat(responses, text_starts, axis=1).T
            pooled[low - 1 : high] = np.maximum(pooled[low - 1 : high], chunk_max)
        return self._head(pooled)[1]

    def gradients(
        self, texts: RaggedArray, log_odds: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return layer gradients, embedding ids and embedding gradients for the mean log loss."""
        ids, padded_log_odds, starts, offsets = self._laid_out(texts, log_odds)
        filters = self.layers["filters"]
        windows = self._windows(ids, padded_log_odds, starts)
        responses = filters @ windows.T
        max_indices = np.stack(
            [a + responses[:, a:b].argmax(axis=1) for a, b in pairwise(offsets)]
        )
        features, scores = self._head(
            responses[np.arange(len(_KERNEL_WIDTHS)), max_indices]
        )
        logit_grads = ((scores - labels) / len(labels)).astype(np.float32)
        pooled_grads = logit_grads[:, None] * self.layers["output"] * (features > 0)
        layer_grads = {
            "filters": np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices])
            * _KERNEL_MASK,
            "biases": pooled_grads.sum(axis=0),
            "output": logit_grads @ features,
            "offset": logit_grads.sum(keepdims=True),
        }
        vector_ids = (
            ids[starts[max_indices][..., None] + np.arange(_MAX_KERNEL_WIDTH)].ravel()
            % _NUM_EMBEDDINGS
        )
        return (
            layer_grads,
            vector_ids,
            (pooled_grads[..., None] * filters).reshape(-1, _EMBEDDING_DIM),
        )

    def _laid_out(
        self, texts: RaggedArray, log_odds: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return padded ids, padded log-odds, window starts and per-text window offsets."""
        log_odds = self.evidence[texts.values] if log_odds is None else log_odds
        ids, text_starts = texts.spaced(_MAX_KERNEL_WIDTH, 0)
        padded_log_odds, _ = texts.with_values(log_odds).spaced(_MAX_KERNEL_WIDTH, 0)
        window_counts = np.maximum(texts.lengths, 1)
        return (
            ids,
            padded_log_odds,
            concat_ranges(text_starts, window_counts),
            lengths_to_offsets(window_counts),
        )

    def _windows(
        self, ids: np.ndarray, log_odds: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the concatenated embeddings of each window. ``starts`` must be ascending."""
        span = slice(starts[0], starts[-1] + _MAX_KERNEL_WIDTH)
        embeddings = self.vectors.take(ids[span] % _NUM_EMBEDDINGS, axis=0).ravel()
        coordinates = (
            np.arange(0, len(embeddings), _EMBEDDING_DIM) + ids[span] % _EMBEDDING_DIM
        )
        embeddings[coordinates] += log_odds[span]
        windows = sliding_window_view(embeddings, _MAX_KERNEL_WIDTH * _EMBEDDING_DIM)[
            ::_EMBEDDING_DIM
        ]
        return windows[starts - starts[0]]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.layers["biases"], 0)
        logits = (
            features.astype(np.float64) @ self.layers["output"] + self.layers["offset"]
        )
        return features, _sigmoid(logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
