"""Readers for change data feeds, where each row has a ``change_type`` and a ``commit_version``.

An update appears as two rows, its preimage and its postimage. Higher versions are newer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.operators.aggregate import summarize
from farehouse.operators.copies import subtract_copies
from farehouse.sources.table import Table

# Row count delta of a change: +1 adds a copy of the row, -1 removes one. Null for unknown types.
SIGN = """CASE
    WHEN change_type IN ('insert', 'update_postimage') THEN 1L
    WHEN change_type IN ('delete', 'update_preimage') THEN -1L
END"""

IS_INSERT = "change_type = 'insert'"


def latest_version_subquery(feed: DataFrame) -> Column:
    """Return the latest version as a scalar subquery. Spark runs it first to filter the scan."""
    return feed.agg(F.max("commit_version")).scalar()


def version_history(feed: DataFrame) -> DataFrame:
    """Return change counts per commit version, with ``is_latest`` flagging the latest version."""
    versions = summarize(
        feed,
        ["commit_version"],
        committed_at="max(commit_timestamp)",
        inserted_rows=f"count_if({IS_INSERT})",
        updated_rows="count_if(change_type = 'update_postimage')",
        deleted_rows="count_if(change_type = 'delete')",
        loaded_files=f"count(DISTINCT if({IS_INSERT}, file_name, NULL))",
    )
    return versions.withColumn(
        "is_latest", col("commit_version") == latest_version_subquery(feed)
    )


def read_changes(feed: DataFrame, after: int | None = None) -> DataFrame:
    """Return changes from versions greater than ``after``, or from the latest one if omitted."""
    version = col("commit_version")
    return feed.where(
        version == latest_version_subquery(feed) if after is None else version > after
    )


def read_inserted_changes(feed: DataFrame, after: int | None = None) -> DataFrame:
    """Filter ``read_changes`` to inserts. If there are none, older versions are not searched."""
    return (
        read_changes(feed, after)
        .where(IS_INSERT)
        .drop("change_type", "commit_timestamp")
    )


def read_projected_changes(
    feed: DataFrame, columns: Sequence[str], after: int | None = None
) -> DataFrame:
    """Select the given columns from ``read_changes``, regardless of change type."""
    return read_changes(feed, after).select(*columns)


def exclude_latest_version(feed: DataFrame) -> DataFrame:
    """Return the change feed without its latest commit version."""
    return feed.where(col("commit_version") < latest_version_subquery(feed))


def rebuild_table(feed: DataFrame, table: Table) -> None:
    """Populate an empty table with the multiset difference of the feed's added and removed rows."""
    added, removed = (
        feed.where(f"{SIGN} = {sign}").to(table.spec.schema) for sign in (1, -1)
    )
    table.append(subtract_copies(added, removed, table.spec.partition_by))
