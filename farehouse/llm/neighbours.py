"""Approximate maximum inner product search (MIPS) using shifted space-filling curves.

An extra coordinate gives all vectors the same norm, which reduces MIPS to nearest neighbour search.
Each curve projects the vectors, applies a random shift and sorts them in Hilbert order. Spark
range-partitions each ordering. A query is compared with the rows in a window around its position
on each curve, and the candidates from all windows are merged and ranked by exact score.

The required window size depends on the data, so it is estimated by running a brute-force search on
a bounded sample of queries and choosing the smallest window that meets the target recall. Data with
low intrinsic dimensionality gets narrow windows; high-dimensional noise gets wide ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    sequence,
    when,
    xxhash64,
)

from farehouse.llm.arrays import RaggedArray, concat_ranges
from farehouse.llm.frames import MaterializeFn, with_position, workspace
from farehouse.llm.hilbert import hilbert_index
from farehouse.llm.tasks import Batches, Columns, map_batches, map_groups
from farehouse.operators.aggregate import summarize
from farehouse.sources.scratch import materialize

_AXES, _BITS = 12, 5
_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, hits binary"
_HIT_DTYPE = np.dtype([("vec_id", "i8"), ("score", "f8")])


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings that control search recall and cost.

    Attributes:
        curves: Number of Hilbert curve orderings.
        recall: Fraction of the sampled queries' true neighbours that the windows must contain.
        sample_queries: Maximum number of queries searched by brute force to size the windows.
        sample_rows: Maximum number of rows collected to fit the projections.
        tile_rows: Number of rows of an ordering that a task holds in memory at once.
    """

    curves: int = 8
    recall: float = 0.96
    sample_queries: int = 256
    sample_rows: int = 4096
    tile_rows: int = 4096


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, or all if fewer exist.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the inner product accumulated
    sequentially in double precision. Ties go to the smaller id, and a query's own id is excluded.

    Rows are dropped if the id is null, or the vector is null, empty, zero, or has a null or
    non-finite component. Valid rows are deduplicated by id, keeping the maximum vector. Shorter
    vectors are zero-padded to match the longest. The result is empty if either input is empty.
    """
    with workspace() as keep:
        # Only the first k + 1 copies of a duplicate vector can appear in any query's top k.
        copy_number = (
            "row_number() OVER (PARTITION BY embedding ORDER BY vec_id) AS copy"
        )
        numbered = _clean_vectors(vectors).selectExpr("*", copy_number)
        rows = keep(numbered.where(f"copy <= {k + 1:d}").drop("copy"))
        queries = keep(_clean_vectors(queries))
        if rows.isEmpty() or queries.isEmpty():
            return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        # Search duplicate queries once, fetching an extra hit so self-matches can be dropped.
        unique_queries = keep(
            queries.groupBy("embedding").agg(F.min("vec_id").alias("query_id"))
        )
        hits = keep(
            _search(
                rows,
                unique_queries.select("query_id", "embedding"),
                k + 1,
                search,
                keep,
            )
        )
        query_mapping = queries.toDF("asker", "embedding").join(
            unique_queries, "embedding"
        )
        neighbours = query_mapping.join(hits, "query_id").where("asker != vec_id")
        rank = "row_number() OVER (PARTITION BY asker ORDER BY rank) AS rank"
        ranked = neighbours.selectExpr("asker AS query_id", rank, "vec_id", "score")
        return materialize(ranked.where(col("rank") <= k))


def _search(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    search: CurveSearchConfig,
    keep: MaterializeFn,
) -> DataFrame:
    points = rows.selectExpr("false AS is_query", "*").union(
        queries.selectExpr("true", "*")
    )
    space = _VectorSpace.fit(points, rows, search)
    points = keep(space.packed(points))
    positions = keep(_compute_curve_positions(points, space, keep))
    window_radius = max(
        _estimate_window_radius(points, positions, space, k, search, keep), k
    )
    tiles = _tiles(points, positions, window_radius, rows.count(), search.tile_rows)
    return _merge_top_k(_search_tiles(tiles, space, k, window_radius), k)


@dataclass(frozen=True)
class _VectorSpace:
    """The vector storage format and each curve's projection into the unit cube."""

    dtype: str
    dimensions: int
    radius: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, points: DataFrame, rows: DataFrame, search: CurveSearchConfig
    ) -> _VectorSpace:
        """Fit random projections biased towards a sample's highest-variance directions."""
        norm = "aggregate(embedding, 0D, (total, x) -> hypot(total, x))"
        dimensions, radius = points.selectExpr(
            "max(size(embedding))", f"max(if(is_query, 0D, {norm}))"
        ).first()
        sample_table = (
            rows.orderBy(xxhash64("vec_id")).limit(search.sample_rows).toArrow()
        )
        sample = _project_to_unit_sphere(
            _to_dense_matrix(sample_table["embedding"].combine_chunks(), dimensions),
            radius,
            False,
        )
        centred = sample - sample.mean(axis=0)
        rng = np.random.default_rng(0)
        directions = centred.T @ rng.normal(size=(search.curves, len(sample), _AXES))
        axes = np.linalg.qr(directions).Q
        # Scale the sample to half the cube's width to leave room for the shift.
        spread = np.abs(centred @ axes).max(axis=(1, 2), keepdims=True)
        projections = axes / (4 * spread + 1e-12)
        centres = rng.uniform(0.4, 0.6, (search.curves, axes.shape[2]))
        dtype = "f4" if dict(points.dtypes)["embedding"] == "array<float>" else "f8"
        shifts = centres - sample.mean(axis=0) @ projections
        return cls(dtype, dimensions, radius, projections, shifts)

    def packed(self, points: DataFrame) -> DataFrame:
        """Serialize each point's embedding into a binary ``vector`` column."""

        def pack_vectors(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                matrix = _to_dense_matrix(batch["embedding"], self.dimensions).astype(
                    self.dtype
                )
                yield batch["is_query"], batch["vec_id"], [
                    row.tobytes() for row in matrix
                ]

        return map_batches(
            points, pack_vectors, "is_query boolean, vec_id long, vector binary"
        )

    def matrix(self, vectors: Iterable[bytes]) -> np.ndarray:
        """Deserialize packed vectors into a float64 matrix with one row per vector."""
        components = np.frombuffer(b"".join(vectors), self.dtype)
        return components.reshape(-1, self.dimensions).astype(float)

    def keys(self, matrix: np.ndarray, is_query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows' Hilbert keys for each curve."""
        unit_vectors = _project_to_unit_sphere(matrix, self.radius, is_query)
        for projection, shift in zip(self.projections, self.shifts):
            cells = np.clip(
                (unit_vectors @ projection + shift) * 2**_BITS, 0, 2**_BITS - 1
            )
            yield hilbert_index(cells, _BITS)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    valid = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return summarize(valid, ["bigint(vec_id) AS vec_id"], embedding="max(embedding)")


def _to_dense_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return matrix


def _project_to_unit_sphere(
    matrix: np.ndarray, radius: float, is_query: np.ndarray | bool
) -> np.ndarray:
    """Normalize queries, divide data rows by ``radius``, and append a coordinate for unit norm."""
    norms = np.hypot.reduce(matrix, axis=1, initial=0)
    scales = np.where(is_query, norms, radius)
    extra_coordinate = np.sqrt(np.maximum(1 - np.square(norms / scales), 0))
    return np.column_stack([matrix / scales[:, None], extra_coordinate])


def _compute_curve_positions(
    points: DataFrame, space: _VectorSpace, keep: MaterializeFn
) -> DataFrame:
    """Compute each point's ``position`` on each ``curve``.

    The position is the number of preceding non-query rows, with all curves concatenated.
    """

    def compute_curve_keys(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            matrix = space.matrix(batch["vector"].to_pylist())
            is_query = batch["is_query"]
            for curve, keys in enumerate(space.keys(matrix, is_query.to_numpy(False))):
                yield np.full(len(batch), curve), keys, is_query, batch["vec_id"]

    schema = "curve int, key long, is_query boolean, vec_id long"
    keyed = keep(map_batches(points, compute_curve_keys, schema))
    ranked = with_position(
        keyed, ["curve", "key", "vec_id", "is_query"], keep, "int(NOT is_query)"
    )
    return ranked.drop("key")


def _estimate_window_radius(
    points: DataFrame,
    places: DataFrame,
    space: _VectorSpace,
    k: int,
    search: CurveSearchConfig,
    keep: MaterializeFn,
) -> int:
    """Estimate the radius that meets the target recall, using each neighbour's closest curve."""
    sample_df = (
        points.where("is_query")
        .orderBy(xxhash64("vec_id"))
        .limit(search.sample_queries)
    )
    sample = sample_df.toArrow()
    query_ids = sample["vec_id"].to_numpy()
    queries = space.matrix(sample["vector"].to_pylist())

    def search_brute_force(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            matrix = space.matrix(batch["vector"].to_pylist())
            yield query_ids, _select_top_k(queries, matrix, ids, k)

    ground_truth = keep(
        _merge_top_k(
            map_batches(
                points.where("NOT is_query"), search_brute_force, _CANDIDATES_SCHEMA
            ),
            k,
        )
    )
    query_positions = places.where("is_query").selectExpr(
        "vec_id AS query_id", "curve", "position AS start"
    )
    # Safe to broadcast: both DataFrames have at most k rows per curve and sampled query.
    true_neighbours = broadcast(
        query_positions.join(broadcast(ground_truth), "query_id")
    )
    pairs = places.where("NOT is_query").join(true_neighbours, ["vec_id", "curve"])
    gaps = summarize(
        pairs, ["query_id", "vec_id"], gap="min(abs(position - start))"
    ).toArrow()
    return (
        int(np.quantile(gaps["gap"], search.recall, method="higher"))
        if len(gaps)
        else 0
    )


def _tiles(
    points: DataFrame, places: DataFrame, reach: int, rows: int, tile_rows: int
) -> DataFrame:
    """Assign each row to one ``tile`` per curve, and each query to all tiles its windows overlap."""
    position = col("position")
    curve_start = col("curve").cast("long") * rows
    radius = when(col("is_query"), reach).otherwise(0)
    low = greatest(position - radius, curve_start)
    high = least(position + radius, curve_start + rows - 1)
    tile = explode(sequence(floor(low / tile_rows), floor(high / tile_rows)))
    joined = places.join(points, ["is_query", "vec_id"])
    return joined.select(
        "curve", tile.alias("tile"), "is_query", "vec_id", position, "vector"
    )


def _search_tiles(
    tiles: DataFrame, space: _VectorSpace, k: int, reach: int
) -> DataFrame:
    def unpack_rows(rows: Iterable[tuple]) -> tuple[np.ndarray, ...]:
        _, ids, positions, vectors = zip(*rows)
        return np.array(ids), np.array(positions), space.matrix(vectors)

    def search_tile(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        groups = (group for _, group in groupby(rows, lambda row: row[0]))
        ids, positions, matrix = unpack_rows(next(groups))
        queries = next(groups, iter(()))
        while batch := list(islice(queries, _QUERY_BATCH_SIZE)):
            query_ids, query_positions, query_matrix = unpack_rows(batch)
            in_window = np.abs(positions - query_positions[:, None]) <= reach
            yield from zip(
                query_ids.tolist(),
                _select_top_k(query_matrix, matrix, ids, k, in_window),
            )

    return map_groups(
        tiles, ["curve", "tile"], search_tile, _CANDIDATES_SCHEMA, order=["is_query"]
    )


def _select_top_k(
    queries: np.ndarray,
    matrix: np.ndarray,
    ids: np.ndarray,
    k: int,
    mask: np.ndarray | bool = True,
) -> list[bytes]:
    """Return each query's serialized top ``k`` hits among the rows selected by ``mask``.

    A matrix product prefilters the candidates. Its rounding depends on row position, so candidates
    above or near the cutoff are rescored in a fixed order. Identical vectors then get identical
    scores in every tile.
    """
    approx_scores = np.where(mask, queries @ matrix.T, -np.inf)
    kth = max(len(ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(matrix).max()
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero(mask & ~(approx_scores < cutoff[:, None]))
    hits = np.zeros(len(row_idx), _HIT_DTYPE)
    hits["vec_id"] = ids[row_idx]
    for query_components, row_components in zip(queries.T, matrix.T):
        hits["score"] += query_components[query_idx] * row_components[row_idx]
    hits = hits[np.lexsort((hits["vec_id"], -hits["score"], query_idx))]
    in_top_k = concat_ranges(0, np.bincount(query_idx, minlength=len(queries))) < k
    return RaggedArray(
        hits[in_top_k],
        np.searchsorted(query_idx[in_top_k], np.arange(len(queries) + 1)),
    ).to_bytes()


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    def merge_candidates(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        top_hits = np.empty(0, _HIT_DTYPE)
        while batch := [hits for (hits,) in islice(rows, _QUERY_BATCH_SIZE)]:
            hits = np.frombuffer(b"".join([top_hits.tobytes(), *batch]), _HIT_DTYPE)
            hits = hits[np.unique(hits["vec_id"], return_index=True)[1]]
            top_hits = hits[np.argsort(-hits["score"], kind="stable")[:k]]
        return ((*key, rank, *hit) for rank, hit in enumerate(top_hits.tolist(), 1))

    return map_groups(candidates, ["query_id"], merge_candidates, _RESULT_SCHEMA)
