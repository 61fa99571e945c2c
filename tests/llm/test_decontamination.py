"""Tests for leak detection, using injected leaks, brute-force search and synthetic benchmarks."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import decontamination, queries
from farehouse.llm.decontamination import (
    RetrievalConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from farehouse.llm.latent import right_singular_vectors
from farehouse.llm.tables import read_corpus_table
from tests.comparing import rows
from tests.llm.corpus import make_documents, apply_random_edits, make_random_text, table

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("block_bytes", [2**19, 60_000], ids=["one block", "several"])
def test_finds_exact_and_paraphrased_items_without_false_positives(spark, block_bytes):
    rng = random.Random(1)
    items = [make_random_text(rng, rng.randint(10, 80)) for _ in range(400)]
    perturbations = [
        lambda item: item,
        lambda item: item.upper().replace(" ", "!!\n"),
        lambda item: apply_random_edits(rng, item, item.count(" ") // 5),
    ]
    leaks = [perturbations[n % 3](item) for n, item in enumerate(items[:150])]
    reversed_items = [" ".join(item.split()[::-1]) for item in items[150:200]]
    snippets = [*leaks, *reversed_items, *[""] * 100]
    texts = [
        f"{make_random_text(rng, rng.randrange(99))} {snippet} {make_random_text(rng, 40)}"
        for snippet in snippets
    ]
    benchmark = table(spark, ITEM_SCHEMA, enumerate(items))
    leaks_df = find_leaks(
        make_documents(spark, texts),
        benchmark,
        RetrievalConfig(block_bytes=block_bytes),
    )
    assert rows(leaks_df, "doc_id", "item_id") == [(n, n) for n in range(150)]


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    rng = random.Random(2)
    question = make_random_text(rng, 24).split()
    paraphrase = " ".join(
        make_random_text(rng, 1) if n % 2 else word for n, word in enumerate(question)
    )
    texts = [
        f"{paraphrase}? Forty-two.",
        f"{paraphrase}? Nine.",
        "Forty-two",
        make_random_text(rng, 5000),
    ]
    benchmark = table(
        spark, f"{ITEM_SCHEMA}, answer string", [(7, " ".join(question), "forty two")]
    )
    leaks_df = find_leaks(make_documents(spark, texts), benchmark)
    assert rows(leaks_df, "doc_id", "item_id", "overlap", "has_answer") == [
        (0, 7, 0.5, True)
    ]


def is_contaminated_reference(text, item, answer):
    def get_passage_starts(words):
        return range(0, max(len(words) - 16, 1), 16)

    for text_start, item_start in product(
        get_passage_starts(text), get_passage_starts(item)
    ):
        passage = item[item_start : item_start + 32]
        window_start = max(text_start - 16, 0)
        answer_window = " ".join(
            text[window_start : text_start + 2 * (len(item) - item_start + 32)]
        )
        threshold = 0.4 if f" {answer} " in f" {answer_window} " else 0.6
        if (
            lcs_length(passage, text[window_start : text_start + 48]) / len(passage)
            >= threshold
        ):
            return True
    return False


def test_matches_brute_force_when_rare_words_are_replaced(spark):
    rng = random.Random(4)
    common_words = [f"w{n}" for n in range(12)]

    def sample_words(size):
        return [
            rng.choice(common_words) if rng.random() < 0.6 else make_random_text(rng, 1)
            for _ in range(size)
        ]

    items = [sample_words(rng.randint(8, 70)) for _ in range(60)]
    explicit_answers = [(None, "w0", "forty two")[n % 3] for n in range(60)]
    answers = [
        answer or " ".join(item[-5:]) for item, answer in zip(items, explicit_answers)
    ]
    texts = []
    for (item, answer), with_answer in product(zip(items, answers), (False, True)):
        paraphrase = [
            word if word in common_words else make_random_text(rng, 1) for word in item
        ]
        suffix = [*sample_words(rng.randrange(120)), *answer.split() * with_answer]
        texts.append([*sample_words(rng.randrange(90)), *paraphrase, *suffix])
    pairs = product(enumerate(texts), enumerate(zip(items, answers)))
    expected = [
        (d, i)
        for (d, text), (i, item) in pairs
        if is_contaminated_reference(text, *item)
    ]
    values = zip(range(60), map(" ".join, items), explicit_answers)
    benchmark = table(spark, f"{ITEM_SCHEMA}, answer string", values)
    leaks_df = find_leaks(
        make_documents(spark, map(" ".join, texts)).coalesce(1), benchmark
    )
    assert len(expected) > 60 and rows(leaks_df, "doc_id", "item_id") == expected


def test_flags_any_13_gram_from_an_item(spark):
    rng = random.Random(5)
    item = make_random_text(rng, 64).split()
    ngrams = [item[n : n + 13] for n in range(52)]
    too_short = item[:12]
    non_contiguous = [*item[:7], "and", *item[7:14]]
    snippets = map(" ".join, [*ngrams, too_short, non_contiguous])
    texts = [
        f"{make_random_text(rng, n % 37)} {snippet} {make_random_text(rng, n % 20)}"
        for n, snippet in enumerate(snippets)
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts), table(spark, ITEM_SCHEMA, [(7, " ".join(item))])
    )
    assert rows(leaks_df, "doc_id", "item_id") == [(n, 7) for n in range(52)]


def test_svd_input_includes_every_passage(spark, monkeypatch):
    def svd_spy(matrix, weights, rank):
        passage_counts.append(matrix.selectExpr("sum(length(lengths))").first()[0])
        return right_singular_vectors(matrix, weights, rank)

    rng, passage_counts = random.Random(6), []
    monkeypatch.setattr(decontamination, "right_singular_vectors", svd_spy)
    docs = make_documents(spark, [make_random_text(rng, 16 * 101) for _ in range(250)])
    find_leaks(docs, table(spark, ITEM_SCHEMA, [(1, make_random_text(rng, 20))]))
    assert passage_counts == [250 * 100 + 1]


def test_corpus_leaks_match_ngram_search(spark, large_dir):
    def extract_ngrams(text):
        words = [
            word.strip(".,!#$%&*|") for word in text.lower().split() if word != "|"
        ]
        return zip(*(words[n:] for n in range(8)))

    items = read_corpus_table(spark, large_dir, "benchmark").collect()
    item_id_by_ngram = {
        ngram: item.item_id for item in items for ngram in extract_ngrams(item.text)
    }
    docs = read_corpus_table(spark, large_dir, "documents").collect()
    expected = {
        (d.doc_id, item_id_by_ngram[ngram])
        for d in docs
        for ngram in item_id_by_ngram.keys() & extract_ngrams(d.text)
    }
    assert (
        set(rows(queries.benchmark_leaks(spark, large_dir), "doc_id", "item_id"))
        == expected
    )


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_leak(spark):
    rng = random.Random(3)
    item = make_random_text(rng, 20)
    values = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
        (None, item),
        (5, item),
        (5, item),
    ]
    values.append((6, f"{make_random_text(rng, 300_000)} {item}"))
    docs = table(spark, "doc_id long, text string", values).selectExpr(
        "*", "0 AS item_id"
    )
    benchmark = table(
        spark, ITEM_SCHEMA, [(1, item), (1, item), (2, None), (3, "?"), (None, "clean")]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert rows(clean_df, "doc_id", "item_id") == [(n, 0) for n in (None, 1, 2, 3, 3)]


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a b"]), (["a b"], []), (["a b"], ["..."])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, texts, items):
    assert (
        rows(
            find_leaks(
                make_documents(spark, texts),
                table(spark, ITEM_SCHEMA, enumerate(items)),
            )
        )
        == []
    )


@settings(max_examples=200)
@given(*[st.lists(st.integers(0, 4), max_size=70)] * 2)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                max(row[-1], prev_row[j + 1], prev_row[j] + (left_word == right_word))
            )
    assert lcs_length(left, right) == row[-1]
