"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import queries
from farehouse.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
    parity_sketches,
)
from farehouse.llm.tables import read_corpus_table
from tests.comparing import rows
from tests.llm.corpus import make_documents, apply_random_edits, make_random_text, table


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(texts, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.words) for doc_id, text in texts}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and 100 * len(a & b) >= similarity.percent * (
            len(a) + len(b) - len(a & b)
        ):
            low, high = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def make_borderline_texts():
    """Build near-duplicates of varied length around the similarity threshold, plus edge cases."""
    rng, texts = random.Random(3), []
    for num_words in (8, 17, 20, 33, 36, 62, 68, 130, 140, 260, 520):
        base = make_random_text(rng, num_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + num_words // 40))
            for _ in range(10)
        ]
        texts += [
            base.rsplit(" ", num_dropped)[0]
            for num_dropped in (num_words // 8, num_words // 6, num_words // 4)
        ]
    cluster_base = make_random_text(rng, 150)
    shared_prefix = make_random_text(rng, 60)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {make_random_text(rng, rng.randint(3, 25))}"
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        " \n\t",
        "One two",
        "one\vTWO ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["ha " * 50, "ha " * 7, "x" * 5000, "x" * 4999 + "y"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [
        (SimilarityConfig(4, 85), 2**20),
        (SimilarityConfig(), 3000),
        (SimilarityConfig(1, 45), 2**20),
    ],
    ids=["whole hubs", "split hubs", "many bands"],
)
def test_components_match_brute_force(spark, similarity, tile_shingles):
    texts = make_borderline_texts()
    result_df = jaccard_components(
        make_documents(spark, texts), similarity, tile_shingles
    )
    assert rows(result_df) == brute_force_clusters(enumerate(texts), similarity)


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [(SimilarityConfig(), 6000), (SimilarityConfig(1, 45), 2**20)],
    ids=["split hubs", "many bands"],
)
def test_counts_each_link_once_per_endpoint(spark, similarity, tile_shingles):
    texts = make_borderline_texts()
    texts += texts[:40] + texts[:10] + [None, ""]
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    link_counts = Counter()
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= similarity.percent * len(a | b):
            link_counts.update((id_a, id_b))
    expected = [
        (*row, link_counts[row[0]])
        for row in brute_force_clusters(enumerate(texts), similarity)
    ]
    edge_cases_df = table(
        spark, "doc_id long, text string", [(None, "a b"), (0, texts[0])]
    )
    docs_df = (
        make_documents(spark, texts)
        .union(edge_cases_df)
        .selectExpr("*", "'own' AS n_links")
    )
    result_df = jaccard_join(docs_df, similarity, tile_shingles)
    assert rows(result_df) == [
        (None, len(shingles("a b", similarity.words)), None, 0),
        *expected,
    ]


def test_sample_corpus_components_and_links_match_brute_force(spark, sample_dir):
    texts = rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    result_df = queries.near_duplicate_components(spark, sample_dir)
    shingle_sets = [(doc_id, shingles(text, 4)) for doc_id, text in texts]
    link_counts = Counter()
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if a and 100 * len(a & b) >= 85 * len(a | b):
            link_counts.update((id_a, id_b))
    assert link_counts and result_df.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
    ]
    assert rows(result_df) == [
        (*row, link_counts[row[0]])
        for row in brute_force_clusters(texts, SimilarityConfig(4, 85))
    ]


def test_sketch_hamming_distance_never_exceeds_symmetric_difference():
    shingle_sets = SimilarityConfig().sets(pa.array(make_borderline_texts()[:80]))
    sketches = parity_sketches(shingle_sets, 256)
    for a, b in combinations(range(len(shingle_sets)), 2):
        distance = np.bitwise_count(sketches[a] ^ sketches[b]).sum()
        assert distance <= len(np.setxor1d(shingle_sets[a], shingle_sets[b]))


def test_deduplication_keeps_lowest_id_per_component_and_preserves_columns(spark):
    rng = random.Random(5)
    long_text = make_random_text(rng, 200_000)
    values = [
        (4, long_text),
        (2, apply_random_edits(rng, long_text, 20)),
        (7, "a b"),
        (7, "a b"),
        (9, "A  B"),
    ]
    values += [(None, "a b"), (10, None), (11, None), (12, ""), (13, "a b"), (13, "z")]
    schema = "doc_id long, text string, component_id string, hub string"
    docs_df = table(spark, schema, [(*row, "own", "own") for row in values])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(doc_id, "own") for doc_id in (None, 2, 7, 10, 11, 12, 13)]
    assert rows(deduplicated_df, "doc_id", "component_id") == expected


def test_empty_input_returns_no_components(spark):
    assert rows(jaccard_components(make_documents(spark, []))) == []
    assert rows(jaccard_join(make_documents(spark, []))) == []
