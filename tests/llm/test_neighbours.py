"""Tests for Hilbert curve nearest-neighbour search against brute-force inner product search."""

import itertools
import math

import numpy as np
import pytest

from farehouse.llm import neighbours, queries
from farehouse.llm.hilbert import hilbert_index
from farehouse.llm.neighbours import CurveSearchConfig, nearest_neighbours
from farehouse.llm.tables import read_corpus_table
from tests.comparing import rows
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, k=20):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in sorted(ids[ids % 20 == 0]):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        nearest = [
            n for n in np.lexsort((ids, -scores))[: k + 1] if ids[n] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[n], scores[n]) for rank, n in enumerate(nearest, 1)
        )


def run_search(spark, values, **search_options):
    vectors_df = (
        table(spark, VECTOR_SCHEMA, values)
        .selectExpr("*", "0 AS score", "0 AS copy")
        .repartition(3)
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    return rows(
        nearest_neighbours(
            vectors_df, queries_df, search=CurveSearchConfig(**search_options)
        )
    )


def recall(results, vectors):
    """Return the fraction of true nearest neighbours retrieved with their exact scores."""
    ground_truth = {(query_id, *hit) for query_id, _, *hit in brute_force_knn(vectors)}
    assert len(results) == len(ground_truth)
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    return len(
        ground_truth & {(query_id, *hit) for query_id, _, *hit in results}
    ) / len(ground_truth)


def test_narrow_windows_meet_recall_target_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 32))
    points = centres[rng.integers(150, size=8000)] + rng.normal(0, 0.15, (8000, 32))
    vectors = dict(enumerate(points.tolist()))
    window_radii = []
    original_tiles = neighbours._tiles
    monkeypatch.setattr(
        neighbours,
        "_tiles",
        lambda *args: window_radii.append(args[2]) or original_tiles(*args),
    )
    results = run_search(spark, vectors.items(), sample_queries=100, tile_rows=500)
    assert recall(results, vectors) >= 0.9
    assert CurveSearchConfig.curves * 2 * window_radii[0] < len(vectors) / 4


def test_windows_widen_for_random_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4000, 48)) * rng.lognormal(0, 0.5, (4000, 1))
    vectors = dict(enumerate(points.tolist()))
    assert (
        recall(
            run_search(spark, vectors.items(), sample_queries=60, tile_rows=700),
            vectors,
        )
        >= 0.9
    )


def test_sample_embeddings_meet_recall_target(spark, sample_dir):
    vectors = dict(
        rows(read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding")
    )
    assert recall(rows(queries.similar_embeddings(spark, sample_dir)), vectors) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = {n: [0.1, 0.7, 0.3] for n in range(-40, 900)}
    assert run_search(spark, vectors.items(), tile_rows=8) == list(
        brute_force_knn(vectors)
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1.0, 2.0], 1: [-3.0, 0.0], 2: [1e150, 1.0], 20: [0.0, 1e-170]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    values = [(40 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 9.0])
    ]
    values += [*(valid_vectors | {1: [-3.0]}).items(), (0, [1.0, 2.0]), (0, [0.5, 9.0])]
    assert run_search(spark, values) == list(brute_force_knn(valid_vectors))


@pytest.mark.parametrize("values", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, values):
    assert run_search(spark, values) == []


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()
