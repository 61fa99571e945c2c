"""Insert-only and SCD type 1 merges into Parquet tables.

All merges are idempotent and minimize writes: new rows are appended, and a partition is
rewritten only if an existing row in it actually changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, lit

from farehouse.functions.months import MONTH_INDEX
from farehouse.functions.text import quoted
from farehouse.functions.times import as_wall_clock
from farehouse.operators.aggregate import summarize
from farehouse.operators.copies import count_duplicates, repeat_rows, subtract_copies
from farehouse.operators.frames import (
    MAX_BROADCAST_BYTES,
    estimate_size_bytes,
    rebalance,
)
from farehouse.operators.keys import assign_keys_in_place, assign_surrogate_keys
from farehouse.operators.sieve import (
    BloomFilter,
    find_differing_groups,
    find_differing_fingerprints,
    split_match_candidates,
)
from farehouse.session import clone_session
from farehouse.sources import files
from farehouse.sources.scratch import cached, materialized
from farehouse.sources.table import Partition, Table

_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


def insert_new(
    table: Table, source: DataFrame, batch: str | None = None, against: str = "true"
) -> None:
    """Append source rows whose key is not in the table. Existing rows are never updated.

    Rows that share a new key are all inserted, and null keys never match. With ``batch``, the
    source holds multiple batches, and the result equals merging them sequentially in ascending
    order of that column. ``against`` is a SQL predicate selecting the target rows to match against.
    """
    key = list(table.spec.key)
    if not table.has_files() and batch is None:
        table.append(source)
        return

    with match_candidates(table, source) as target_df:
        existing_keys_df, candidates_df, new_df = (
            target_df.where(against).select(*key),
            source,
            source.limit(0),
        )
        if batch is None and table.spec.time_column:
            candidates_df, new_df = split_match_candidates(
                source, existing_keys_df, key
            )
        # Shuffle duplicates as one row plus a count to avoid skew from hot keys.
        counts_df = count_duplicates(candidates_df, "_copies")
        if batch is not None:
            counts_df = _keep_first_batch_per_key(counts_df, key, batch)
        counts_df = counts_df.join(existing_keys_df.distinct(), key, "left_anti")
        table.append(
            new_df.unionByName(
                repeat_rows(counts_df, "_copies", table.spec.partition_by)
            )
        )


def resume_append(table: Table, df: DataFrame) -> None:
    """Finish an interrupted append of ``df``. No row written before it may equal a row of ``df``."""
    partition_cols = table.spec.partition_by
    target_df = table.read_partitions(
        map(tuple, df.select(*partition_cols).distinct().collect())
    )
    table.append(subtract_copies(df.to(table.spec.schema), target_df, partition_cols))


def upsert(
    table: Table,
    source: DataFrame,
    update_if: str = "true",
    outline: DataFrame | None = None,
    in_place: bool = False,
    suspects: DataFrame | None = None,
) -> None:
    """Overwrite matched target rows, even with nulls, and insert unmatched source rows.

    Matched rows keep their surrogate key, even when they move to another partition.

    Args:
        source: One row per key, matched with null-safe equality. The merge fails rather than
            update a row twice or assign two surrogate keys to one key.
        update_if: A SQL predicate on ``new`` and ``old`` that must hold to update a matched row.
        outline: Rows with the source's keys, timestamps and months, if cheaper to compute.
        in_place: Trade extra scans for less shuffling. Suits a large source that is cheap to
            rescan and already grouped by partition, such as rows read from monthly partitions.
        suspects: With ``in_place``, the source rows flagged by ``split_duplicate_candidates``, if
            known. Avoids reshuffling the other rows' fingerprints when assigning surrogate keys.
    """
    table.recover()
    if not table.has_files():
        _insert(table, source, in_place, suspects)
        return

    with (
        match_candidates(table, source if outline is None else outline) as target_df,
        materialized(
            _find_changes(table, source, target_df, update_if, in_place)
        ) as changes_df,
    ):
        # One row per distinct combination of match status, old partition and new partition.
        moves = changes_df.select("_matched", "_from", "_to").distinct().collect()
        updated_partitions = {
            tuple(move[col])
            for move in moves
            if move["_matched"]
            for col in ("_from", "_to")
        }
        if updated_partitions:
            _rewrite_partitions(
                table,
                changes_df.where("_matched"),
                changes_df.where("_matched"),
                updated_partitions,
            )
        if not all(move["_matched"] for move in moves):
            _insert(table, changes_df.where("NOT _matched"))


def insert_missing(
    table: Table,
    source: DataFrame,
    outline: DataFrame | None = None,
    in_place: bool = False,
    suspects: DataFrame | None = None,
) -> None:
    """Run an insert-only ``upsert``, assigning surrogate keys if the table defines one."""
    table.recover()
    if not table.has_files():
        _insert(table, source, in_place, suspects)
        return

    def find_unmatched(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        return source_df.alias("new").join(
            target_df.alias("old"), _build_join_condition(table), "left_anti"
        )

    with match_candidates(table, source if outline is None else outline) as target_df:
        if not in_place:
            _insert(table, find_unmatched(source, target_df))
            return
        candidates_df, new_df = split_match_candidates(
            source, target_df, table.spec.key
        )
        key = list(map(quoted, table.spec.key))
        unmatched_df = find_unmatched(
            *_prune_unchanged_rows(table, candidates_df, target_df, key)
        )
        with materialized(
            rebalance(unmatched_df, table.spec.partition_by)
        ) as rebalanced_df:
            _insert(table, new_df.unionByName(rebalanced_df), in_place, suspects)


def replace_rows(table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
    """Delete the rows in ``old_df`` and insert ``new_df``, including its surrogate keys.

    Both are scanned several times and must not depend on the table's files. The surrogate keys of
    ``old_df`` are never reassigned.
    """
    partition_cols = table.spec.partition_by
    partitions = {
        tuple(row)
        for row in old_df.select(*partition_cols)
        .union(new_df.select(*partition_cols))
        .distinct()
        .collect()
    }
    if not partitions:
        return
    if table.spec.surrogate:
        files.touch(
            table.spark,
            f"{_get_high_water_mark_dir(table)}/{get_max_surrogate_key(table)}",
        )
    _rewrite_partitions(table, old_df, new_df, partitions)


@contextmanager
def match_candidates(table: Table, source: DataFrame) -> Iterator[DataFrame]:
    """Yield the target rows that may match a source key, with few false positives.

    A key may be stored in any month partition, but it determines the table's ``time_column``. Most
    source timestamps fall within their partition's month, and target rows in those time ranges are
    candidates. The remaining history is filtered to the few out-of-month keys before any shuffle.
    """
    if table.spec.time_column is None or not table.has_files():
        yield table.read()
        return
    time_col = quoted(table.spec.time_column)
    key = [quoted(name) for name in table.spec.key]
    is_in_month = f"year({as_wall_clock(time_col)}) = year AND month({as_wall_clock(time_col)}) = month"
    group_exprs = [f"if({is_in_month}, {MONTH_INDEX}, NULL) AS _month"]
    group_exprs += [f"if({is_in_month}, NULL, {name}) AS {name}" for name in key]
    epoch_micros = f"unix_micros({time_col})"
    with cached(
        summarize(
            source,
            group_exprs,
            first=f"min({epoch_micros})",
            last=f"max({epoch_micros})",
        )
    ) as summary_df:
        bounds = summarize(
            summary_df, ["_month"], first="min(first)", last="max(last)"
        ).collect()
        format_range = f"{time_col} BETWEEN timestamp_micros({{}}) AND timestamp_micros({{}})".format
        range_filters = {
            month: format_range(start or 0, end or 0) for month, start, end in bounds
        }
        out_of_month_filter = range_filters.pop(None, None)
        in_month_filter = " OR ".join(range_filters.values()) or "false"
        candidates_df = table.read().where(in_month_filter)
        if out_of_month_filter:
            out_of_month_df = summary_df.where("_month IS NULL")
            remaining_df = table.read().where(
                f"{time_col} IS NULL OR {out_of_month_filter} AND NOT ({in_month_filter})"
            )
            candidates_df = candidates_df.union(
                semi_join_on_key(table, remaining_df, out_of_month_df)
            )
        yield candidates_df


def semi_join_on_key(
    table: Table, target_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Return the target rows whose key is in ``lookup_df``, shuffling few unmatched rows."""
    candidates_df, _, keys_df = _prefilter_by_keys(table, target_df, lookup_df)
    return candidates_df.alias("old").join(
        keys_df.alias("new"), _build_join_condition(table), "semi"
    )


def get_max_surrogate_key(table: Table) -> int:
    """Return the highest surrogate key assigned so far, using Parquet footers to avoid a scan."""
    if not table.has_files():
        return 0
    target_df = replace(
        table, spark=clone_session(table.spark, _AGGREGATE_PUSHDOWN_CONF)
    ).read()
    marker_paths = files.glob_paths(table.spark, f"{_get_high_water_mark_dir(table)}/*")
    high_water_marks = [int(path.rsplit("/", 1)[1]) for path in marker_paths]
    return max(
        [target_df.agg(F.max(table.spec.surrogate)).first()[0] or 0, *high_water_marks]
    )


def _get_high_water_mark_dir(table: Table) -> str:
    """Return the directory of marker files named after the max surrogate key before each delete."""
    return f"{table.path.rstrip('/')}.keys"


def _keep_first_batch_per_key(df: DataFrame, key: list[str], batch: str) -> DataFrame:
    has_null_key = " OR ".join(f"{quoted(column)} IS NULL" for column in key)
    with_first_batch_df = df.withColumn(
        "_first", F.min(batch).over(Window.partitionBy(*key))
    )
    return with_first_batch_df.where(
        f"{quoted(batch)} = _first OR {has_null_key}"
    ).drop("_first")


def _source_columns(table: Table) -> list[str]:
    return [
        quoted(name) for name in table.spec.schema.names if name != table.spec.surrogate
    ]


def _build_join_condition(table: Table) -> Column:
    """Match ``new`` to ``old`` by key. Non-null columns use ``=``, which can reuse a key shuffle."""
    conditions = (
        f"new.{quoted(name)} {'=' if name in table.spec.required else '<=>'} old.{quoted(name)}"
        for name in table.spec.key
    )
    return expr(" AND ".join(conditions))


def _prefilter_by_keys(
    table: Table, target_df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the target rows that may match ``lookup_df``, those that cannot, and the join keys."""
    keys_df = lookup_df.select(*map(quoted, table.spec.key))
    if estimate_size_bytes(keys_df) <= MAX_BROADCAST_BYTES:
        return target_df, target_df.limit(0), broadcast(keys_df)
    return *split_match_candidates(target_df, keys_df, table.spec.key), keys_df


def _prune_unchanged_rows(
    table: Table, source: DataFrame, target_df: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter both sides to keys whose source row may be new or differ in ``columns``.

    If ``columns`` include the partition columns, only differing partitions are compared row by row.
    """
    key = table.spec.key
    partition_cols = table.spec.partition_by
    projected_df = target_df.select(*columns)
    casts = {
        field.name: F.col(quoted(field.name)).cast(field.dataType)
        for field in projected_df.schema
    }
    source = source.withColumns(casts)
    sides = [source.select(*columns), projected_df]
    if partition_cols and set(partition_cols) <= set(projected_df.columns):
        in_changed_partition = _build_partition_filter(
            find_differing_groups(*sides, partition_cols)
        )
        sides = [side.where(in_changed_partition) for side in sides]
    bloom_filter = BloomFilter.of(
        find_differing_fingerprints(*sides, key, left_only=True)
    )
    return bloom_filter.catch(source, key), bloom_filter.catch(target_df, key)


def _build_partition_filter(partitions_df: DataFrame) -> Column:
    """Build a predicate that selects the given partitions and allows partition pruning."""
    partition_values = array(*map(quoted, partitions_df.columns))
    return partition_values.isin([lit(list(row)) for row in partitions_df.collect()])


def _find_changes(
    table: Table,
    source: DataFrame,
    target_df: DataFrame,
    update_if: str,
    in_place: bool,
) -> DataFrame:
    """Return new or changed source rows with their stored surrogate key and old and new partition."""
    spec = table.spec
    value_cols = _source_columns(table)
    is_unchanged = " AND ".join(
        f"new.{column} <=> old.{column}" for column in value_cols
    )

    def build_partition_expr(alias: str) -> str:
        columns_sql = ", ".join(
            f"{alias}.{quoted(column)}" for column in spec.partition_by
        )
        return f"CAST(array({columns_sql}) AS ARRAY<BIGINT>)"

    if in_place:
        source, target_df = _prune_unchanged_rows(table, source, target_df, value_cols)
    old_df = target_df.selectExpr("*", "true AS _stored").alias("old")
    joined_df = source.alias("new").join(old_df, _build_join_condition(table), "left")
    return joined_df.where(
        f"_stored IS NULL OR (NOT ({is_unchanged}) AND ({update_if}))"
    ).selectExpr(
        *[f"new.{column}" for column in value_cols],
        *([f"old.{quoted(spec.surrogate)}"] if spec.surrogate else []),
        "_stored IS NOT NULL AS _matched",
        f"{build_partition_expr('old')} AS _from",
        f"{build_partition_expr('new')} AS _to",
    )


def _rewrite_partitions(
    table: Table, old_df: DataFrame, new_df: DataFrame, partitions: set[Partition]
) -> None:
    """Rewrite the partitions, deleting the keys in ``old_df`` and inserting ``new_df``.

    Retained rows are already grouped by partition, so only the new rows are shuffled.
    """
    spec = table.spec
    target_df = table.read_partitions(partitions)
    if duplicate := new_df.groupBy(*spec.key).count().where("count > 1").first():
        raise ValueError(f"A key is repeated: {duplicate}")
    candidates_df, unaffected_df, delete_keys_df = _prefilter_by_keys(
        table, target_df, old_df
    )
    retained_df = candidates_df.alias("old").join(
        delete_keys_df.alias("new"), _build_join_condition(table), "left_anti"
    )
    inserts_df = rebalance(new_df.to(spec.schema), spec.partition_by)
    table.rewrite(
        unaffected_df.unionByName(retained_df).unionByName(inserts_df), partitions
    )


def _insert(
    table: Table,
    df: DataFrame,
    in_place: bool = False,
    suspects: DataFrame | None = None,
) -> None:
    spec = table.spec
    df = df.selectExpr(*_source_columns(table))
    if spec.surrogate:
        max_key = get_max_surrogate_key(table)
        partition_cols = spec.partition_by
        if in_place:
            df = assign_keys_in_place(
                df, spec.key, spec.surrogate, max_key, partition_cols, suspects
            )
        else:
            df = assign_surrogate_keys(df, spec.key, spec.surrogate, max_key)
    table.append(df if in_place else rebalance(df, spec.partition_by))
