"""Lineage and audit columns that record each row's source file and write time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp


def add_file_lineage(source_df: DataFrame) -> DataFrame:
    """Add the full source file path as ``file_name`` and the load time as ``created_on``."""
    return source_df.selectExpr(
        "*", "_metadata.file_path AS file_name", "current_timestamp() AS created_on"
    )


def add_modified_timestamp(df: DataFrame) -> DataFrame:
    """Add the write timestamp as ``modified_on``."""
    return df.withColumn("modified_on", current_timestamp())
