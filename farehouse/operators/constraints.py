"""Not-null and unique-key constraints, which Parquet tables don't enforce natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, raise_error

from farehouse.functions.text import quoted


def count_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count a key's ``not_null`` and ``unique`` violations in one pass, returning a row per rule.

    ``not_null`` counts rows with a null in any key column. Among the remaining rows, ``unique``
    counts duplicates beyond the first row of each key.
    """
    has_null = " OR ".join(f"{quoted(column)} IS NULL" for column in key_columns)
    key_counts = df.groupBy(*key_columns).agg(expr("count(*) AS _rows"))
    totals = key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS checked_rows",
        f"coalesce(sum(if({has_null}, _rows, 0)), 0) AS nulls",
        f"coalesce(sum(if({has_null}, 0, _rows - 1)), 0) AS repeats",
    )
    results_df = totals.selectExpr(
        "checked_rows",
        "stack(2, 'not_null', nulls, 'unique', repeats) AS (rule, violations)",
    )
    return results_df.selectExpr(
        "rule", "checked_rows", "violations", "violations = 0 AS passed"
    )


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add checks that fail the job on a null in any of ``columns``, so a write commits nothing."""
    checked_columns = {
        c: coalesce(quoted(c), raise_error(f"{c} must not be null")) for c in columns
    }
    return df.withColumns(checked_columns) if checked_columns else df
