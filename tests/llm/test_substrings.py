"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import queries
from farehouse.llm.string_sort import multikey_quicksort
from farehouse.llm.substrings import remove_duplicate_substrings
from farehouse.llm.tables import read_corpus_table
from tests.comparing import rows
from tests.llm.corpus import make_documents, apply_random_edits, make_random_text, table


def brute_force_dedupe(texts, length):
    seen_windows = set()
    for doc_id, text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen_windows:
                removal_mask[start : start + length] = b"x" * length
            seen_windows.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], retained_bytes


def make_repetitive_texts():
    rng = random.Random(2)
    passage = make_random_text(rng, 60)
    line = make_random_text(rng, 12)
    texts = [
        f"{make_random_text(rng, 30)} {passage[: rng.randint(80, 130)]}|"
        for _ in range(40)
    ]
    texts += [
        f"{make_random_text(rng, 9)}{passage[rng.randrange(200) :]}" for _ in range(20)
    ]
    texts += [
        f"{make_random_text(rng, 20)} {line} {make_random_text(rng, 20)}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, passage * 3, 4) for _ in range(20)]
    texts += ["".join(rng.choices("a\0", [30, 1], k=400)) for _ in range(10)]
    texts += [
        None,
        "",
        "short",
        "short",
        "q" * 99,
        "q" * 100,
        "q" * 101,
        "ab" * 300,
        "é€" * 90,
    ]
    texts += [
        "é" + passage[::-1],
        "è" + passage[::-1],
        passage[:60],
        passage[60:120],
        passage,
    ]
    rng.shuffle(texts)
    return texts + texts[:5]


@pytest.mark.parametrize(
    ("length", "bucket_rows"), [(100, 10**5), (100, 60), (7, 2000), (2, 9000)]
)
def test_substring_removal_matches_brute_force(spark, length, bucket_rows):
    texts = make_repetitive_texts()
    result_df = remove_duplicate_substrings(
        make_documents(spark, texts), length, bucket_rows
    )
    expected = list(brute_force_dedupe(enumerate(texts), length))
    assert rows(result_df, "doc_id", "removed_spans", "kept") == expected


def test_sample_corpus_deduplication_matches_brute_force(spark, sample_dir):
    texts = rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = []
    for doc_id, spans, retained_bytes in brute_force_dedupe(texts, 100):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc_id, len(retained_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert rows(queries.repeated_substrings(spark, sample_dir)) == expected


def test_handles_long_texts_duplicate_rows_and_column_name_collisions(spark):
    long_text = make_random_text(random.Random(4), 150_000)
    num_bytes = len(long_text.encode())
    values = [
        (-3, long_text),
        (-3, long_text),
        (5, f"<{long_text}>{long_text[:200]}"),
        (None, long_text),
    ]
    schema = "doc_id long, text string, kept int, places int"
    result_df = remove_duplicate_substrings(
        table(spark, schema, [(*row, 0, 8) for row in values])
    )
    assert rows(
        result_df, "doc_id", "length(kept)", "size(removed_spans)", "places"
    ) == [
        (None, num_bytes, 0, 8),
        (-3, num_bytes, 0, 8),
        (5, 2, 2, 8),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_substrings(make_documents(spark, []))) == []


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=19, max_size=19),
        min_size=1,
    )
)
def test_multikey_quicksort_sorts_lexicographically(strings):
    matrix = np.array(strings, np.uint8)
    order = multikey_quicksort(matrix)
    assert sorted(order) == list(range(len(strings)))
    assert matrix[order].tolist() == sorted(strings)
