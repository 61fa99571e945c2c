"""The manually maintained load control table, in which enabled months are pending ingestion.

Year and month are strings, such as ``("2024", "03")``, and are compared without normalization.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from farehouse.operators.merge import upsert
from farehouse.schemas import FILE_MONTH, LOAD_CONTROL
from farehouse.sources.table import Table, TableSpec

MonthName = tuple[str, str]

_SPEC = TableSpec(LOAD_CONTROL, key=FILE_MONTH, required=tuple(LOAD_CONTROL.names))


def get_control_table(spark: SparkSession, path: str) -> Table:
    """Return the control table stored in the given Parquet directory."""
    return Table(spark, path, _SPEC)


def get_pending_partitions(control_df: DataFrame) -> list[MonthName]:
    """Return the distinct enabled months in ascending order."""
    return sorted(
        {
            tuple(row)
            for row in control_df.where("enabled").select(*FILE_MONTH).collect()
        }
    )


def is_listed(months: Iterable[MonthName]) -> Column:
    """Build a predicate that matches control rows for the given months."""
    return array(*FILE_MONTH).isin([lit(list(month)) for month in months])


def mark_partitions_done(
    control_df: DataFrame, completed_months: Iterable[MonthName]
) -> DataFrame:
    """Return the control rows with the completed months disabled."""
    return control_df.withColumn(
        "enabled", col("enabled") & ~is_listed(completed_months)
    )


def enable_partitions(control_table: Table, months: Iterable[MonthName]) -> None:
    """Upsert the given months as enabled to queue them for loading."""
    rows = [(year, month, True) for year, month in set(months)]
    upsert(control_table, control_table.spark.createDataFrame(rows, LOAD_CONTROL))
