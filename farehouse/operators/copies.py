"""Rows that repeat: choosing one of them, counting them, and restoring them from their count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from farehouse.functions.text import quoted
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import rebalance

# The most copies of a row that are produced in one place.
COPIES_PER_CHUNK = 10_000


def dedupe_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One whole row per key: that with the lowest ``order_by`` (SQL expressions, nulls first).

    The remaining columns settle ties, so the choice is the same in every run. Null is a key like
    any other. ``count_as`` names a further column for the number of rows that had the key.
    """
    keys = [quoted(column) for column in key]
    others = ", ".join(quoted(column) for column in df.columns if column not in key)
    lowest = f"min(struct({', '.join(order_by)}, struct({others}) AS _row))._row"
    chosen = summarize(df, keys, _row=lowest, _copies="count(*)")
    count = [f"_copies AS {quoted(count_as)}"] if count_as else []
    return chosen.selectExpr(*keys, "_row.*", *count)


def count_duplicates(
    df: DataFrame, count_as: str, weight: str | None = None
) -> DataFrame:
    """One row per distinct row, with its number of copies or the sum of their ``weight``."""
    columns = [field for field in df.schema if field.name != weight]
    names = [quoted(field.name) for field in columns]
    # A grouping column would come back with 0.0 in place of -0.0.
    doubles = {
        quoted(field.name)
        for field in columns
        if isinstance(field.dataType, DoubleType)
    }
    signed = {
        name: f"_signed{position}"
        for position, name in enumerate(names)
        if name in doubles
    }
    counted = summarize(
        df,
        names,
        **{alias: f"min({name})" for name, alias in signed.items()},
        **{count_as: f"sum({quoted(weight)})" if weight else "count(*)"},
    )
    values = [f"{signed.get(name, name)} AS {name}" for name in names]
    return counted.selectExpr(*values, quoted(count_as))


def repeat_rows(
    df: DataFrame, count: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Each row as often as its ``count`` column says; the inverse of ``count_copies``.

    A row with very many copies is first cut into chunks that are spread over the cluster. The
    result is ready to be written by ``partition_by``: regrouping it would gather the copies again.
    """
    columns = [quoted(column) for column in df.columns if column != count]
    n, chunk = quoted(count), COPIES_PER_CHUNK
    few = rebalance(df.where(f"{n} > 0 AND {n} <= {chunk}"), partition_by)
    many = (
        df.where(f"{n} > {chunk}")
        .selectExpr("*", f"explode(sequence(0L, {n} - 1, {chunk})) AS _done")
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_done", *columns)
        .selectExpr(*columns, f"least({n} - _done, {chunk}) AS {n}")
    )
    repeated = f"explode(array_repeat(true, int({n}))) AS _copy"
    return few.unionByName(many).selectExpr(*columns, repeated).drop("_copy")


def subtract_copies(
    df: DataFrame, other: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """``df.exceptAll(other)``, without making all copies of a row in one task."""
    signed = df.selectExpr("*", "1L AS _sign").unionByName(
        other.selectExpr("*", "-1L AS _sign")
    )
    return repeat_rows(
        count_duplicates(signed, "_copies", weight="_sign"), "_copies", partition_by
    )
