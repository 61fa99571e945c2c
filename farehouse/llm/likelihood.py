"""Score documents by masked pseudo-likelihood, using a network trained on the same corpus.

Each word is masked in turn and predicted from its context on both sides, and the log-probabilities
are summed. The network predicts a word class (*cell*): frequent words have a dedicated cell and
rarer words share cells. A word's probability within its cell is its corpus count divided by the
cell's total count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, monotonically_increasing_id

from farehouse.llm.adam import Adam
from farehouse.llm.arrays import RaggedArray, coalesce_arrays, mix64, concat_ranges
from farehouse.llm.frames import deduplicate_by_id, workspace
from farehouse.llm.tasks import (
    Batches,
    Columns,
    count_keys,
    map_batches,
    sum_over_tasks,
)
from farehouse.llm.window_network import NUM_CELLS, WindowNetwork
from farehouse.llm.words import hash_normalized_words, rebatch_by_bytes
from farehouse.operators.aggregate import summarize
from farehouse.sources.scratch import materialize

_DEDICATED_CELLS = NUM_CELLS // 2
_RARE_CELL = NUM_CELLS - 1
_TRAIN_BATCH_SIZE = 512
_SHUFFLE_BUFFER_SIZE = 2**18
_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the network.

    In each epoch, every partition trains a local replica on masked words from all its documents,
    and the replicas are averaged. Scores therefore vary slightly with the partitioning.

    Attributes:
        reach: Number of context words on each side.
        mask_rate: Fraction of words masked and trained on per epoch. Each epoch resumes where the
            previous one stopped, so the defaults train on every word in the corpus once.
        listed_words: Number of most frequent words to broadcast as the vocabulary. Counts for the
            remaining words are looked up with a join.
    """

    reach: int = 2
    passes: int = 2
    mask_rate: float = 0.5
    learning_rate: float = 0.01
    listed_words: int = 2**17


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent words by rank, with their cells and within-cell log-probabilities.

    The last entry of ``cells`` and ``log_shares`` is for out-of-vocabulary words.
    """

    words: pd.Index
    cells: np.ndarray
    log_shares: np.ndarray
    cell_counts: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, size: int) -> _Vocabulary:
        top_words = word_counts.orderBy(desc("count"), "key").limit(size).toArrow()
        total = word_counts.agg(F.sum("count")).first()[0] or 0
        counts = top_words["count"].to_numpy()
        ranks = np.arange(len(top_words))
        shared_cells = _DEDICATED_CELLS + ranks % (_RARE_CELL - _DEDICATED_CELLS)
        cells = np.append(
            np.where(ranks < _DEDICATED_CELLS, ranks, shared_cells), _RARE_CELL
        )
        cell_counts = np.bincount(
            cells, np.append(counts, total - counts.sum()), NUM_CELLS
        )
        log_shares = np.log(np.append(counts, 1) / np.maximum(cell_counts[cells], 1))
        words = pd.Index(top_words["key"].to_numpy())
        return cls(words, cells.astype(np.int16), log_shares, cell_counts)

    def ranks(self, words: RaggedArray) -> np.ndarray:
        return self.words.get_indexer(words.values.view(np.int64))


def score_documents(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Compute ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each ``doc_id``.

    Tokens are lowercased words without punctuation, and every token is scored. A text that is null
    or has no words gets a log-likelihood of 0 and a null perplexity. Rows are deduplicated by id,
    keeping the maximum text; rows with a null id are scored individually. Other columns are
    ignored, and empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    texts = docs.select("text")
    sc = docs.sparkSession.sparkContext
    with workspace() as keep:
        word_counts = keep(count_keys(texts, _word_hashes))
        vocabulary = sc.broadcast(_Vocabulary.of(word_counts, config.listed_words))
        network = WindowNetwork.from_counts(vocabulary.value.cell_counts, config.reach)
        for epoch in range(config.passes):
            network = _train_epoch(texts, vocabulary, network, config, epoch)

        row_id = monotonically_increasing_id().alias("row")
        scored = keep(_score_cells(docs, vocabulary, network).select("*", row_id))
        # Out-of-vocabulary words are too rare to skew this join.
        rare_words = scored.selectExpr("row", "explode(rare_words) AS key").join(
            word_counts, "key"
        )
        rare_log_counts = summarize(rare_words, ["row"], log_counts="sum(ln(count))")
        totals = scored.join(rare_log_counts, "row", "left").selectExpr(
            "doc_id", "n_tokens", "listed_part + nvl(log_counts, 0) AS log_likelihood"
        )
        perplexity = "exp(try_divide(-log_likelihood, n_tokens)) AS pseudo_perplexity"
        return materialize(totals.selectExpr("*", perplexity))


def _word_hashes(batches: Batches) -> Iterator[np.ndarray]:
    return (
        hash_normalized_words(batch["text"]).values
        for batch in rebatch_by_bytes(batches)
    )


def _train_epoch(
    texts: DataFrame,
    vocabulary: Broadcast[_Vocabulary],
    network: WindowNetwork,
    config: TrainingConfig,
    epoch: int,
) -> WindowNetwork:
    def iter_masked_examples(batches: Batches) -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(batches):
            words = hash_normalized_words(batch["text"])
            cells = words.with_values(
                vocabulary.value.cells[vocabulary.value.ranks(words)]
            )
            draws = (
                mix64(words.values + mix64(concat_ranges(0, words.lengths)))
                >> np.uint64(32)
            ) / 2**32
            is_masked = (draws - epoch * config.mask_rate) % 1 < config.mask_rate
            yield network.examples(cells)[is_masked]

    def train_partition(batches: Batches) -> np.ndarray:
        """Train a replica; return its weight delta times its example count, then that count."""
        replica = network.with_flat(network.flat())
        rng = np.random.default_rng(epoch)
        count = 0
        optimizer = Adam(replica.layers, damping=1e-5)
        for examples in coalesce_arrays(
            iter_masked_examples(batches), _SHUFFLE_BUFFER_SIZE
        ):
            num_steps = -(-len(examples) // _TRAIN_BATCH_SIZE)
            for batch_indices in np.array_split(
                rng.permutation(len(examples)), num_steps
            ):
                gradients = replica.gradients(examples[batch_indices])
                optimizer.step(gradients, config.learning_rate / (epoch + 1) ** 0.5)
            count += len(examples)
        return count * np.append(replica.flat() - network.flat(), 1)

    sums = sum_over_tasks(texts, train_partition, (len(network.flat()) + 1,))
    return network.with_flat(network.flat() + sums[:-1] / max(sums[-1], 1))


def _score_cells(
    docs: DataFrame, vocabulary: Broadcast[_Vocabulary], network: WindowNetwork
) -> DataFrame:
    """Compute each document's log-likelihood, excluding the log counts of its ``rare_words``."""

    def score_texts(batches: Batches) -> Iterator[Columns]:
        vocab = vocabulary.value
        for batch in rebatch_by_bytes(batches):
            words = hash_normalized_words(batch["text"])
            ranks = vocab.ranks(words)
            examples = network.examples(words.with_values(vocab.cells[ranks]))
            log_probs = vocab.log_shares[ranks]
            for start in range(0, len(examples), _SCORING_BATCH_SIZE):
                batch_slice = slice(start, start + _SCORING_BATCH_SIZE)
                log_probs[batch_slice] += network.log_probabilities(
                    examples[batch_slice]
                )
            rare_idx = np.flatnonzero(ranks < 0)
            offsets = np.searchsorted(rare_idx, words.offsets)
            rare_words = pa.ListArray.from_arrays(
                offsets, words.values[rare_idx].view(np.int64)
            )
            doc_log_probs = np.bincount(words.owners, log_probs, len(batch))
            yield batch["doc_id"], words.lengths, doc_log_probs, rare_words

    schema = "doc_id long, n_tokens long, listed_part double, rare_words array<long>"
    return map_batches(docs, score_texts, schema)
