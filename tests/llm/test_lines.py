"""Tests for line-block deduplication against a brute-force search of earlier documents."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.decontamination import lcs_length
from farehouse.llm.lines import BlockRule, remove_common_blocks
from farehouse.llm.patience import align
from tests.comparing import rows
from tests.llm.corpus import make_documents, make_random_text, table


def get_line_spans(lines):
    return {
        range(start, end): tuple(lines[start:end])
        for start, end in combinations(range(len(lines) + 1), 2)
    }


def find_duplicate_lines(lines, seen_blocks):
    eligible_blocks = {
        span: block
        for span, block in get_line_spans(lines).items()
        if len(block) >= 3 or len("".join(block)) >= 100
    }
    return {
        index
        for span, block in eligible_blocks.items()
        if block in seen_blocks
        for index in span
    }


def brute_force_dedupe(texts):
    seen_blocks = set()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        removed = find_duplicate_lines(lines, seen_blocks)
        seen_blocks.update(get_line_spans(lines).values())
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), sorted(removed)


@pytest.mark.parametrize("rare_holders", [1, 4, 500])
def test_block_removal_matches_brute_force_regardless_of_line_frequency(
    spark, rare_holders
):
    rng, texts = random.Random(1), []
    blocks = [
        [make_random_text(rng, rng.choice([2, 12, 30])) for _ in range(n % 4 + 1)]
        for n in range(40)
    ]
    for _ in range(120):
        lines = ["Home"]
        for index, block in enumerate(blocks):
            if rng.random() < 0.5 / (index + 1):
                lines += [make_random_text(rng, 5), *block[rng.randrange(2) :]]
        texts.append("\n".join([*lines, make_random_text(rng, 5)]))
    texts += [texts[7]] * 60
    result_df = remove_common_blocks(
        make_documents(spark, texts), rare_holders=rare_holders
    )
    assert rows(result_df) == list(brute_force_dedupe(texts))


@pytest.mark.parametrize("rare_holders", [1, 4, 500])
def test_block_removal_matches_brute_force_for_random_line_order(spark, rare_holders):
    rng = random.Random(2)
    lines = [make_random_text(rng, rng.choice([1, 1, 12, 30])) for _ in range(60)]
    weights = [1 / rank for rank in range(1, 61)]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 14))) for _ in range(80)
    ]
    result_df = remove_common_blocks(
        make_documents(spark, texts), rare_holders=rare_holders
    )
    assert rows(result_df) == list(brute_force_dedupe(texts))


@pytest.mark.parametrize(("section_lines", "rare_holders"), [(1, 4), (2, 500), (5, 1)])
def test_removes_blocks_spanning_section_boundaries(spark, section_lines, rare_holders):
    rng, texts = random.Random(6), []
    lines = [make_random_text(rng, rng.choice([1, 1, 12, 30])) for _ in range(150)]
    for _ in range(40):
        starts = rng.choices(range(len(lines)), k=rng.randint(1, 8))
        texts.append(
            "\n".join(line for n in starts for line in lines[n : n + rng.randint(1, 5)])
        )
    result_df = remove_common_blocks(
        make_documents(spark, texts), BlockRule(), rare_holders, section_lines
    )
    assert rows(result_df) == list(brute_force_dedupe(texts))


def test_removes_blank_lines_between_sections_of_duplicate_document(spark):
    text = "\n\n".join(f"line {n}" for n in range(20))
    result_df = remove_common_blocks(
        make_documents(spark, [text, text]), section_lines=4
    )
    assert rows(result_df, "doc_id", "text") == [(0, text), (1, "")]


def test_long_source_document_is_not_aligned_in_full(spark):
    class SizeLimitedBlockRule(BlockRule):
        def repeated(self, hashes, sizes, earlier_hashes):
            if max(len(hashes), len(earlier_hashes)) > 300:
                raise ValueError("A whole book was sent to an alignment.")
            return super().repeated(hashes, sizes, earlier_hashes)

    source_lines = [f"line {n}" for n in range(5_000)]
    excerpts = ["\n".join([f"page {n}", *source_lines[254:259]]) for n in range(1, 200)]
    result_df = remove_common_blocks(
        make_documents(spark, ["\n".join(source_lines), *excerpts]),
        SizeLimitedBlockRule(),
    )
    assert rows(result_df.where("doc_id > 0"), "doc_id", "text") == [
        (n, f"page {n}") for n in range(1, 200)
    ]


def test_removes_reordered_and_repeated_blocks(spark):
    block_a, block_b = "a\nb\nc", "d\n\ne\nf"
    texts = [f"{block_a}\n{block_b}", f"{block_b}\nown\n{block_a}\nwords\n{block_b}"]
    result_df = remove_common_blocks(make_documents(spark, texts))
    assert rows(result_df, "doc_id", "text") == [(0, texts[0]), (1, "own\nwords")]


@settings(max_examples=300)
@given(
    *[st.lists(st.sampled_from(["a", "b", "c", "d" * 60, "e" * 100]), max_size=16)] * 2
)
def test_block_rule_finds_all_shared_blocks_meeting_size_threshold(later, earlier):
    blocks = BlockRule().repeated(later, [len(line) for line in later], earlier)
    assert set().union(*blocks) == find_duplicate_lines(
        later, set(get_line_spans(earlier).values())
    )


def test_flags_all_lines_of_long_reversed_document_as_duplicates():
    hashes = list(range(50_000))
    assert set().union(
        *BlockRule().repeated(hashes, [100] * 50_000, hashes[::-1])
    ) == set(hashes)


def test_handles_whitespace_nulls_duplicate_rows_and_extra_columns(spark):
    values = [(1, "a\nb\nc\nx\na\nb\nc"), *[(2, "\nnew\n a\r\n\n\tb\nc \n\nend\n")] * 2]
    values += [(3, None), (4, ""), (5, "\n\n\n"), (6, "\n\n\n"), (None, "a\nb\nc")]
    docs_df = table(spark, "doc_id long, text string", values)
    docs_df = docs_df.selectExpr("*", "1 AS removed_lines", "2 AS all", "3 AS number")
    result_df = remove_common_blocks(docs_df)
    expected = dict([values[-1], *values[:-1], (2, "\nnew\n\nend\n")])
    assert rows(result_df, "doc_id", "text", "number") == [
        (*row, 3) for row in expected.items()
    ]


def test_long_near_duplicate_keeps_only_changed_line(spark):
    lines = [f"line {n}" for n in range(50_000)]
    texts = ["\n".join(lines), "\n".join([*lines[:999], "new", *lines[1000:]])]
    assert rows(remove_common_blocks(make_documents(spark, texts)), "text") == [
        (texts[0],),
        ("new",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_common_blocks(make_documents(spark, []))) == []


@settings(max_examples=200)
@given(*[st.lists(st.integers(0, 9), max_size=25)] * 2)
def test_alignment_pairs_equal_items_in_order(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        prev_i < i and prev_j < j for (prev_i, prev_j), (i, j) in pairwise(matches)
    )
    assert bool(matches) == bool(set(left) & set(right))


@settings(max_examples=200)
@given(*[st.lists(st.integers(0, 15), unique=True)] * 2)
def test_alignment_of_unique_items_matches_lcs_length(left, right):
    assert len(align(left, right)) == lcs_length(left, right)


def test_alignment_prefers_unique_items_over_repeated_items():
    assert align("a}}}", "}}}a") == [(0, 3)]
