"""The toxicity classifier, on held-out documents. The rude words are made up for the tests."""

import random
from dataclasses import replace

import numpy as np
import pytest

from farehouse.llm import queries, text_cnn
from farehouse.llm.arrays import RaggedArray
from farehouse.llm.tables import read_corpus_table
from farehouse.llm.text_cnn import TextCnn
from farehouse.llm.toxicity import calibrate, train_classifier
from tests.comparing import get_executed_plan, rows
from tests.llm.corpus import make_random_text, table

DOCUMENT = "doc_id long, text string, lang string"
LABEL = "doc_id long, toxic int"
TOXIC_WORDS = ["grawlix", "jarn", "nittle", "quimp"]


@pytest.fixture(scope="module")
def classifier(spark):
    """Train on data with 200 duplicates of a toxic text, which must not bias its benign words."""
    rng = random.Random(1)
    samples = [(n % 5 == 0, " ".join(rng.sample(TOXIC_WORDS, 2))) for n in range(400)]
    texts = [
        f"{make_random_text(rng, 30)} {toxic_phrase * is_toxic} {make_random_text(rng, 30)}"
        for is_toxic, toxic_phrase in samples
    ]
    texts += ["harmless little words then jarn quimp"] * 200
    labels = [*enumerate([int(is_toxic) for is_toxic, _ in samples] + [1] * 200)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (9999, 1)]
    docs_df = table(spark, DOCUMENT, [(n, text, "en") for n, text in enumerate(texts)])
    return train_classifier(
        docs_df.repartition(3), table(spark, LABEL, labels), steps=200
    )


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    labeled_pdf = scores_df.join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    for is_flagged in (labeled_pdf.predicted == 1, labeled_pdf.rejected):
        assert (
            labeled_pdf.toxic[is_flagged].mean() > 0.9
            and is_flagged[labeled_pdf.toxic == 1].mean() > 0.85
        )


def test_scores_each_row_using_only_its_full_text(spark, classifier):
    long_text = make_random_text(random.Random(2), 200_000)
    records = [
        (1, None, None),
        (2, "", "xx"),
        (3, long_text, "en"),
        (4, f"{long_text} JARN, nittle!", "en"),
    ]
    records += [
        (5, "harmless little words then", "en"),
        *[(None, "quimp grawlix", None)] * 2,
    ]
    docs_df = table(spark, DOCUMENT, records)
    docs_df = docs_df.selectExpr("*", "9 AS threshold", "9 AS score", "9 AS row")
    results = rows(classifier.classify(docs_df), "doc_id", "rejected", "score")
    assert [row[:2] for row in results] == [(None, True)] * 2 + [
        (n, n == 4) for n in range(1, 6)
    ]
    assert all(0 <= row[2] <= 1 for row in results) and results[2][2] == pytest.approx(
        results[3][2]
    )
    accepted_df = classifier.drop_rejected(docs_df)
    assert rows(accepted_df) == rows(docs_df.where("doc_id != 4"))
    assert get_executed_plan(accepted_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = table(spark, DOCUMENT, [(0, "a", "en"), (1, "b", "de")])
    model = train_classifier(docs_df, table(spark, LABEL, labels))
    assert (
        rows(model.classify(docs_df), "round(score, 6)", "int(rejected)")
        == [(score, score)] * 2
    )
    assert rows(model.classify(docs_df.limit(0))) == []


def test_training_drops_duplicates_but_keeps_partially_overlapping_texts(spark):
    """Each text has a unique language, which gets a threshold only if deduplication keeps it."""
    rng = random.Random(3)
    shared_passage = make_random_text(rng, 60)
    long_text = make_random_text(rng, 2000)
    texts = [f"{shared_passage} {make_random_text(rng, 40)}" for _ in range(40)]
    texts += [long_text, f"{long_text} jarn", long_text.upper(), *texts]
    docs_df = table(
        spark, DOCUMENT, [(n, text, f"{n:02}") for n, text in enumerate(texts)]
    )
    model = train_classifier(
        docs_df, table(spark, LABEL, [(n, 0) for n in range(len(texts))])
    )
    assert rows(model.thresholds, "lang") == [(f"{n:02}",) for n in range(41)]


def test_calibrates_decision_threshold_per_language(spark):
    records = [
        ("low", 0, 0.08),
        ("low", 1, 0.22),
        ("high", 0, 0.72),
        ("high", 1, 0.9),
    ] * 20
    records += [("rare", 1, 0.1), (None, 1, 0.1)]
    thresholds_df = calibrate(
        table(spark, "lang string, toxic int, score double", records)
    )
    assert rows(thresholds_df) == [("high", 0.75), ("low", 0.2), ("rare", 0.5)]


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    rng = np.random.default_rng(0)
    network = TextCnn.constant(0.5)
    texts = rng.integers(10, 60, (600, 12), np.int32)
    labels = np.arange(600) % 2
    texts[:, 4:6] = np.where(labels[:, None], [1, 2], [2, 1])
    train_texts = RaggedArray.of(texts[:400], np.int32)
    test_texts = RaggedArray.of(texts[400:], np.int32)
    network.fit(
        train_texts,
        train_texts.with_values(np.zeros(4800, np.float32)),
        labels[:400],
        0.5,
        500,
    )
    assert ((network.scores(test_texts) > 0.5) == labels[400:]).mean() > 0.95


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    base_network = TextCnn.constant(0.5)
    base_network.layers["output"] += rng.normal(
        0, 0.3, len(base_network.layers["output"])
    )
    return replace(base_network, vectors=base_network.vectors * 100)


def test_chunked_pooling_matches_per_text_pooling(network, monkeypatch):
    texts = [
        np.random.default_rng(n).integers(1, 999, n, np.int32)
        for n in (0, 1, 40, 0, 7, 14)
    ]
    expected = [network.scores(RaggedArray.of([text], np.int32))[0] for text in texts]
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    np.testing.assert_allclose(
        network.scores(RaggedArray.of(texts, np.int32)), expected, rtol=1e-5
    )


def test_gradients_match_finite_differences(network):
    texts = RaggedArray.of(
        np.random.default_rng(1).integers(1, 50, (6, 9), np.int32), np.int32
    )
    labels = np.arange(6) % 2
    layer_grads, ids, sparse_grads = network.gradients(
        texts, np.zeros(54, np.float32), labels
    )
    embedding_grads = np.zeros_like(network.vectors)
    np.add.at(embedding_grads, ids, sparse_grads)
    weights_and_grads = [
        (network.layers[name], gradient) for name, gradient in layer_grads.items()
    ]
    for weights, gradient in [*weights_and_grads, (network.vectors, embedding_grads)]:
        losses = []
        for step in (0.002, -0.004, 0.002):
            weights += step * gradient / np.linalg.norm(gradient)
            losses.append(-np.log(np.abs(1 - labels - network.scores(texts))).mean())
        assert (losses[0] - losses[1]) / 0.004 == pytest.approx(
            np.linalg.norm(gradient), rel=0.03
        )
