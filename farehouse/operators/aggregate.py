"""Grouped aggregations and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from farehouse.functions.text import quoted

# Buckets are about 1.6% wide. Fewer than 100,000 of them cover the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 64


def summarize(df: DataFrame, by: Sequence[str], **measures: str) -> DataFrame:
    """Group and aggregate using SQL expressions: ``summarize(df, ["year"], trips="count(*)")``."""
    aggregates = [expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items()]
    return df.groupBy(*map(expr, by)).agg(*aggregates)


def add_running_totals(
    df: DataFrame, by: Sequence[str], order_by: str, sum_columns: Sequence[str]
) -> DataFrame:
    """Add a running total ``<column>_so_far`` and a group total ``<column>_total`` per sum column.

    A window over an entire group would run in a single task. Instead, each group is split into
    narrow buckets of the numeric ``order_by`` column: rows are summed within their bucket, and the
    group-wide window sees only one subtotal per bucket. ``df`` must have one row per group and
    ``order_by`` value, with no nulls in either.
    """
    clamped_value = f"greatest(least(double({quoted(order_by)}), 1e308), -1e308)"
    bucket_expr = f"signum({clamped_value}) * log1p(abs({clamped_value})) * {_BUCKETS_PER_LOG_UNIT}"
    # A nullable join key would add a filter to one side and stop both sides from sharing a scan.
    bucketed_df = df.selectExpr("*", f"coalesce(bigint({bucket_expr}), 0) AS _band")

    group_window = Window.partitionBy(*by).orderBy("_band")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucketed_df.groupBy(*by, "_band").agg(
        *[F.sum(c).alias(c) for c in sum_columns]
    )
    offsets = bucket_totals.select(
        *by,
        "_band",
        *[
            zeroifnull(F.sum(c).over(preceding_window)).alias(f"{c}_so_far")
            for c in sum_columns
        ],
        *[F.sum(c).over(full_window).alias(f"{c}_total") for c in sum_columns],
    )

    bucket_window = Window.partitionBy(*by, "_band").orderBy(order_by)
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"{c}_so_far": col(f"{c}_so_far") + F.sum(c).over(bucket_window)
        for c in sum_columns
    }
    return (
        bucketed_df.join(offsets, [*by, "_band"])
        .withColumns(running_totals)
        .drop("_band")
    )
