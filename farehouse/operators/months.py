"""Helpers for listing the monthly partitions in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.functions.months import Month
from farehouse.schemas import FILE_MONTH


def list_months(df: DataFrame) -> list[Month]:
    """Return the distinct (year, month) pairs, oldest first, one per file or partition."""
    return sorted(tuple(row) for row in df.select(*FILE_MONTH).distinct().collect())
