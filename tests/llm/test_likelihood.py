"""Pseudo-likelihood scoring tests using word counts, finite differences and a synthetic grammar."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from farehouse.llm.arrays import RaggedArray
from farehouse.llm.likelihood import TrainingConfig, score_documents
from farehouse.llm.window_network import NUM_CELLS, WindowNetwork
from tests.comparing import rows
from tests.llm.corpus import VOCABULARY, make_documents, make_random_text, table


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial = WindowNetwork.from_counts(rng.integers(1, 99, NUM_CELLS), reach=2)
    return initial.with_flat(initial.flat() + rng.normal(0, 0.2, len(initial.flat())))


def test_symbol_probabilities_sum_to_one_for_fixed_context(network):
    examples = np.column_stack(
        [np.arange(NUM_CELLS), np.tile([5, 9, 700, NUM_CELLS], (NUM_CELLS, 1))]
    )
    assert np.exp(network.log_probabilities(examples)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_context_is_bidirectional_and_excludes_target_and_other_documents(network):
    examples = network.examples(
        RaggedArray.of([np.array([1, 2, 3]), np.array([4])], np.int64)
    )
    assert examples[[1, 3]].tolist() == [
        [2, NUM_CELLS, 1, 3, NUM_CELLS],
        [4, *[NUM_CELLS] * 4],
    ]


def test_gradients_match_finite_differences(network):
    examples = np.random.default_rng(1).integers(0, NUM_CELLS, (20, 5))
    for name, gradient in network.gradients(examples).items():
        step = 0.01 * gradient / np.linalg.norm(gradient)
        perturbed = (
            network.layers | {name: network.layers[name] + sign * step}
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -WindowNetwork(2, layers).log_probabilities(examples).mean()
            for layers in perturbed
        )
        assert (loss_plus - loss_minus) / 0.02 == pytest.approx(
            np.linalg.norm(gradient), rel=0.01
        )


@pytest.mark.parametrize("listed_words", [100, 3000, 2**17])
def test_untrained_scores_match_unigram_model_regardless_of_vocabulary_size(
    spark, listed_words
):
    rng = random.Random(1)
    texts = [make_random_text(rng, rng.randint(1, 400)) for _ in range(100)]
    counts = Counter(" ".join(texts).split())
    scores_df = score_documents(
        make_documents(spark, texts),
        TrainingConfig(passes=0, listed_words=listed_words),
    )
    for (_, n_tokens, score, perplexity), text in zip(
        rows(scores_df), texts, strict=True
    ):
        log_probs = [math.log(counts[word] / counts.total()) for word in text.split()]
        assert (n_tokens, score) == (
            len(log_probs),
            pytest.approx(sum(log_probs), rel=1e-5),
        )
        assert perplexity == pytest.approx(math.exp(-score / n_tokens))


def test_training_learns_word_order(spark):
    rng = random.Random(2)
    phrases = [VOCABULARY[n : n + 3] for n in range(0, 120, 3)]
    ordered = [sum(rng.choices(phrases, k=100), []) for _ in range(600)]
    shuffled = [rng.sample(words, len(words)) for words in ordered[:10]]
    docs_df = make_documents(spark, map(" ".join, ordered + shuffled))
    perplexities = [
        row[-1] for row in rows(score_documents(docs_df, TrainingConfig(mask_rate=0.5)))
    ]
    assert max(perplexities[:600]) < 5 and min(perplexities[600:]) > 120


def test_default_training_learns_word_order_from_small_corpus(spark):
    rng = random.Random(4)
    phrases = [VOCABULARY[n : n + 3] for n in range(0, 120, 3)]
    ordered = [sum(rng.choices(phrases, k=100), []) for _ in range(600)]
    shuffled = [rng.sample(words, len(words)) for words in ordered[:10]]
    docs_df = make_documents(spark, map(" ".join, ordered + shuffled))
    perplexities = [row[-1] for row in rows(score_documents(docs_df))]
    assert max(perplexities[:600]) < 5 and min(perplexities[600:]) > 120


def test_scores_edge_case_rows_and_very_long_texts(spark):
    values = [(1, None), (2, " ?! "), (3, "A b"), (3, "A b"), (None, "a"), (None, "a")]
    values.append((4, make_random_text(random.Random(3), 300_000)))
    docs_df = table(spark, "doc_id long, text string", values).selectExpr(
        "*", "0 AS row"
    )
    actual = rows(score_documents(docs_df, TrainingConfig(listed_words=50)))
    expected_token_counts = [(None, 1), (None, 1), (1, 0), (2, 0), (3, 2), (4, 300_000)]
    assert [row[:2] for row in actual] == expected_token_counts
    assert all(
        row[2:] == (0, None) if row[1] == 0 else -math.inf < row[2] < 0
        for row in actual
    )


def test_empty_input_returns_no_scores(spark):
    assert rows(score_documents(make_documents(spark, []))) == []
