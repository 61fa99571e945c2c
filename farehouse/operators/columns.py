"""Helpers for adding columns to a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import TimestampType

from farehouse.functions.text import content_hash, quoted
from farehouse.functions.times import as_wall_clock


def derive(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or overwrite columns with SQL expressions, all evaluated against the input columns."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def add_row_hash(df: DataFrame, columns: Sequence[str], hash_column: str) -> DataFrame:
    """Add a hash key that depends only on the values of ``columns``. Timestamps are read in UTC."""
    timestamp_columns = {
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    }
    hash_inputs = [
        as_wall_clock(quoted(c)) if c in timestamp_columns else quoted(c)
        for c in columns
    ]
    return df.selectExpr(f"{content_hash(hash_inputs)} AS {quoted(hash_column)}", "*")


def block_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stop downstream filters from recomputing expensive columns; the columns move to the end.

    Predicate pushdown inlines a column's full expression at every reference, but Spark doesn't do
    this for generator output. Filters on other columns are still pushed down.
    """
    other_columns = [quoted(column) for column in df.columns if column not in columns]
    return df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )
