"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, getbit, shiftright, struct

from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import broadcast_if_small
from farehouse.sources.scratch import materialize, materialized

MaterializeFn = Callable[[DataFrame], DataFrame]

_MAX_BROADCAST_BYTES = 16 * 2**20

# By default, Parquet checks the page size only after at least 100 rows. Large records then produce
# multi-megabyte pages, and the codecs retain off-heap buffers of that size.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


@contextmanager
def workspace() -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames in shared storage until the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df, **_SMALL_PAGE_OPTIONS))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. Null ids are all kept.

    In the common case of no duplicates, only the ids are shuffled.
    """
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    if counts.where("count > 1").isEmpty():
        return docs
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    ranked = docs.where("doc_id IS NOT NULL").select(
        struct("*").alias("row"), row_number.alias("n")
    )
    return ranked.where("n = 1").select("row.*").union(docs.where("doc_id IS NULL"))


def select_non_null_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()


def join_by_id(df: DataFrame, lookup_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Join a wide DataFrame to a narrow, materialized lookup, replacing columns of the same name.

    A small lookup is broadcast. Otherwise a shuffle hash join is used to avoid sorting the texts.
    """
    return df.drop(*set(lookup_df.columns) - {key}).join(
        _with_hash_join_hint(lookup_df), key
    )


def join_subset_by_id(
    df: DataFrame, lookup_df: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Join like ``join_by_id``, for a lookup that covers only a subset of the documents.

    If the lookup is too large to broadcast but its id bitmap is not, only matching rows are
    shuffled. With ``keep_others``, a second scan adds the unmatched rows with nulls in the lookup
    columns, so ``df`` should be cheap to read.
    """
    df = df.drop(*set(lookup_df.columns) - {"doc_id"})
    how = "left" if keep_others else "inner"
    if (broadcast_df := _broadcast_or_none(lookup_df)) is not None:
        return df.join(broadcast_df, "doc_id", how)
    hinted_df = lookup_df.hint("shuffle_hash")
    bitmap = _broadcast_or_none(_build_id_bitmap(lookup_df))
    if bitmap is None:
        return df.join(hinted_df, "doc_id", how)
    joined = _join_bitmap(df, bitmap, "left_semi").join(hinted_df, "doc_id")
    if not keep_others:
        return joined
    return joined.unionByName(
        _join_bitmap(df, bitmap, "left_anti"), allowMissingColumns=True
    )


def semi_join_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose integer ``doc_id`` is in ``ids_df``. Null ids never match."""
    return _join_bitmap(df, _with_hash_join_hint(_build_id_bitmap(ids_df)), "left_semi")


def anti_join_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_ids`` excludes, including those with a null id."""
    return _join_bitmap(df, _with_hash_join_hint(_build_id_bitmap(ids_df)), "left_anti")


def _build_id_bitmap(ids_df: DataFrame) -> DataFrame:
    """Build a materialized bitmap of the ids, with 64 consecutive ids per row.

    If the ids are dense, a bitmap of millions is still small enough to broadcast, which avoids
    shuffling the wide rows.
    """
    bitmap = summarize(
        ids_df.selectExpr("bigint(doc_id) AS id").dropna(),
        ["shiftright(id, 6) AS word"],
        bits="bit_or(shiftleft(1L, int(id & 63)))",
    )
    return materialize(bitmap)


def _join_bitmap(df: DataFrame, bitmap: DataFrame, how: str) -> DataFrame:
    doc_id = df["doc_id"].cast("long")
    is_set = getbit(bitmap["bits"], doc_id.bitwiseAND(63).cast("int")) == 1
    return df.join(bitmap, (shiftright(doc_id, 6) == bitmap["word"]) & is_set, how)


def _with_hash_join_hint(df: DataFrame) -> DataFrame:
    broadcast_df = _broadcast_or_none(df)
    return df.hint("shuffle_hash") if broadcast_df is None else broadcast_df


def _broadcast_or_none(df: DataFrame) -> DataFrame | None:
    maybe_broadcast = broadcast_if_small(df, _MAX_BROADCAST_BYTES)
    return None if maybe_broadcast is df else maybe_broadcast


def with_position(
    df: DataFrame, order: Sequence[str], keep: MaterializeFn, weight: str = "1"
) -> DataFrame:
    """Add ``position``, the cumulative ``weight`` of all preceding rows when sorted by ``order``.

    Running totals are computed in parallel per range partition, then offset by the totals of the
    preceding partitions.
    """
    range_partitioned = df.repartitionByRange(*order)
    weighted = keep(
        range_partitioned.selectExpr(
            "*", "spark_partition_id() AS _part", f"{weight} AS _weight"
        )
    )
    totals = weighted.groupBy("_part").agg(F.sum("_weight").alias("total"))
    offsets = totals.selectExpr(
        "_part", "sum(total) OVER (ORDER BY _part) - total AS _base"
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = col("_base") + F.sum("_weight").over(window) - col("_weight")
    # The offsets are safe to broadcast because there is only one row per partition.
    return weighted.join(broadcast(offsets), "_part").select(
        *df.columns, position.alias("position")
    )


def connected_components(input_edges: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). Each step is a min
    aggregation and a join, so no task has to collect a node's neighbours.
    """
    pairs = input_edges.toDF("a", "b").where("a != b")
    edges = keep(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges):
        # Materialize the minima, since Spark only splits a skewed join if it shuffles both sides.
        parents = keep(edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest"))
        large_star = edges.join(parents, "root", "left").selectExpr(
            "node", "nvl(lowest, root) AS root"
        )
        min_roots = keep(large_star.groupBy("node").agg(F.min("root").alias("lowest")))
        small_star = large_star.join(min_roots, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = keep(small_star.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    degrees = endpoints.groupBy("id").agg(
        expr("max(is_leaf) AND count(*) > 1").alias("unsettled")
    )
    return degrees.where("unsettled").isEmpty()
