"""Deterministic k-means over histograms, independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.operators.aggregate import summarize
from farehouse.sources.scratch import materialize

Centroid = tuple[float, ...]


def cluster_histograms(df: DataFrame, key: str, k: int) -> DataFrame:
    """Cluster rows by their normalized ``counts``, an integer array with a positive sum.

    Adds ``total``, a zero-based ``cluster`` and the Euclidean ``distance`` from each normalized
    histogram to its centroid, the cluster mean weighted by ``total``. Produces ``k`` clusters, or
    one per distinct distribution if there are fewer. Every row is assigned to its nearest centroid.

    MLlib's k-means initializes from a sample of each partition. This uses farthest-first seeding
    and computes centroids as ratios of integer sums, so results are bit-for-bit reproducible.
    """
    df = materialize(
        df.selectExpr("*", "aggregate(counts, 0L, (sum, n) -> sum + n) AS total")
    )
    centroids: list[Centroid] = []
    centroid_history: list[list[Centroid]] = []
    while True:
        # This also reseeds any cluster that has become empty.
        while len(centroids) < k and (seed := _find_next_centroid(df, key, centroids)):
            centroids.append(seed)
        if not centroids or centroids in centroid_history:
            return _assign_clusters(df, centroids)
        centroid_history.append(centroids)
        centroids = _means(_assign_clusters(df, centroids), len(centroids[0]))


def _assign_clusters(df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    centroid_literals = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_diffs = "zip_with(counts, centre, (n, share) -> pow(n / total - share, 2))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square))"
    distances = f"transform(CAST(array({centroid_literals}) AS ARRAY<ARRAY<DOUBLE>>), centre -> {distance})"
    return (
        df.selectExpr("*", f"{distances} AS _distances")
        .selectExpr(
            "*",
            "int(array_position(_distances, array_min(_distances))) - 1 AS cluster",
            "array_min(_distances) AS distance",
        )
        .drop("_distances")
    )


def _find_next_centroid(
    df: DataFrame, key: str, centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the normalized histogram with the largest weighted error; None if all errors are 0."""
    error = expr("total * pow(coalesce(distance, 1), 2)")
    farthest_row = (
        _assign_clusters(df, centroids)
        .where(error > 0)
        .orderBy(error.desc(), key)
        .first()
    )
    return _normalize_counts(farthest_row.counts) if farthest_row else None


def _means(assigned_df: DataFrame, num_bins: int) -> list[Centroid]:
    bin_sums = f"array({', '.join(f'sum(counts[{i}])' for i in range(num_bins))})"
    clusters = summarize(assigned_df, ["cluster"], counts=bin_sums).collect()
    return [_normalize_counts(counts) for _, counts in sorted(clusters)]


def _normalize_counts(counts: Sequence[int]) -> Centroid:
    total = sum(counts)
    return tuple(n / total for n in counts)
