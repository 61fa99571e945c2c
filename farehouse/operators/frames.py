"""DataFrame helpers for broadcasts, unions and rebalancing before a write."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from farehouse.functions.text import quoted

MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 16


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint only if the DataFrame's estimated size is at most ``max_bytes``.

    A larger DataFrame is returned unchanged: the join then shuffles, and adaptive query execution
    handles skewed keys. Estimating evaluates ``df`` once, so it should be materialized or cheap.
    """
    return broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame's rows. This triggers a Spark job."""
    row_bytes = " + ".join(map(_field_bytes, df.schema))
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Co-locate each partition's rows before a write to produce fewer, larger files.

    Unlike ``repartition``, this splits a large partition across tasks according to its size.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given nullable schema that the optimizer knows is empty."""
    return spark.range(1).limit(0).drop("id").to(schema)


def _field_bytes(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, AtomicType) and not isinstance(
        data_type, StringType | BinaryType
    ):
        return f"{_BYTES_PER_FIELD}L"
    return (
        f"{_BYTES_PER_FIELD}L + coalesce(octet_length(string({quoted(field.name)})), 0)"
    )
