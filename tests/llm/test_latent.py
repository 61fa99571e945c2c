"""Tests for passage splitting and for randomized SVD against a dense SVD reference."""

import numpy as np
import pyarrow as pa

from farehouse.llm import decontamination, latent
from farehouse.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    right_singular_vectors,
    term_ids,
)
from farehouse.llm.words import hash_normalized_words
from tests.llm.corpus import VOCABULARY, table


def test_passages_cover_exactly_their_source_document_terms():
    word_hashes = hash_normalized_words(
        pa.array([" ".join(VOCABULARY[n * n : n * n + n]) for n in range(55)])
    )
    passages = Passages.of(word_hashes)
    for doc_index, terms in enumerate(term_ids(word_hashes)):
        assert set(passages.terms[passages.owners == doc_index].ravel()) - {0} == set(
            terms
        )


def test_leading_singular_vectors_match_dense_svd(spark):
    rng = np.random.default_rng(0)
    topics = [np.arange(1, 41) + 40 * rng.integers(5) for _ in range(300)]
    columns = np.array(
        [rng.choice(t, PASSAGE_WORDS, replace=False) for t in topics], np.int32
    )
    scales = rng.uniform(0.5, 2, 300)
    weights = np.append(0, rng.uniform(0.5, 2, 200))
    dense = np.zeros((300, 201))
    np.put_along_axis(dense, columns, scales[:, None] * weights[columns], axis=1)
    packed_df = table(
        spark, "columns binary, scale double", zip(map(bytes, columns), scales)
    )
    actual = right_singular_vectors(packed_df.repartition(3), weights, rank=5)
    np.testing.assert_allclose(
        np.abs(np.linalg.svd(dense).Vh[:5] @ actual), np.eye(5), atol=0.01
    )


def test_projection_includes_each_row_once_regardless_of_batching(monkeypatch):
    monkeypatch.setattr(latent, "_ROWS_AT_ONCE", 7)
    rng = np.random.default_rng(0)
    columns = rng.integers(1, 50, (40, PASSAGE_WORDS))
    columns *= rng.random(columns.shape) < np.linspace(0, 1, 40)[:, None]
    scales = rng.random(40)
    vectors = np.vstack([np.zeros(3), rng.random((49, 3))])
    field_names = ["columns", "lengths", "scales"]
    for split_points in ([], [0, 1, 3, 7, 30, 40], range(40)):
        records = map(
            latent.packed_rows,
            np.split(columns, split_points),
            np.split(scales, split_points),
        )
        batches = (pa.record_batch(record, field_names) for record in records)
        actual = np.vstack(
            [
                scale * sums
                for _, scale, sums in latent._project_batches(batches, vectors)
            ]
        )
        np.testing.assert_allclose(
            actual, scales[:, None] * vectors[columns].sum(axis=1), rtol=1e-6
        )


def test_corpus_matrix_is_stored_sparsely_in_few_records(spark, monkeypatch):
    storage_stats = []
    original_svd = decontamination.right_singular_vectors

    def spy_on_svd(matrix_df, weights, rank):
        storage_stats.append(
            matrix_df.selectExpr("count(*)", "sum(length(columns))").first()
        )
        return original_svd(matrix_df, weights, rank)

    monkeypatch.setattr(decontamination, "right_singular_vectors", spy_on_svd)
    words = [f"w{n}" for n in range(16_000)]
    docs_df = table(spark, "doc_id long, text string", [(1, " ".join(words))])
    benchmark_df = table(
        spark, "item_id long, text string", [(7, " ".join(words[100:130]))]
    )
    leaks_df = decontamination.find_leaks(docs_df, benchmark_df)
    assert leaks_df.select("doc_id", "item_id").collect() == [(1, 7)]
    ((num_records, num_bytes),) = storage_stats
    assert num_records == 2 and num_bytes < 1000


def test_svd_uses_one_partition_per_core_and_small_final_product(spark, monkeypatch):
    passes, original_sum = [], latent.sum_over_tasks

    def spy_on_sum(matrix_df, partial_fn, shape):
        passes.append((matrix_df.rdd.getNumPartitions(), shape))
        return original_sum(matrix_df, partial_fn, shape)

    monkeypatch.setattr(latent, "sum_over_tasks", spy_on_sum)
    columns = np.arange(20 * PASSAGE_WORDS, dtype=np.int32).reshape(20, -1)
    packed_df = table(
        spark, "columns binary, scale double", zip(map(bytes, columns), [1.0] * 20)
    )
    right_singular_vectors(packed_df.repartition(20), np.ones(columns.size), rank=4)
    num_cores = spark.sparkContext.defaultParallelism
    assert passes == [(num_cores, (columns.size, 20))] * 2 + [(num_cores, (20, 20))]
