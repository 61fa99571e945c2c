"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.sources.datasets import TABLES
from farehouse.sources.table import Table


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load the tables from ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet(?)", [str(pattern)]
        )
    return connection


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to an Arrow table, casting timezone-aware timestamps to naive UTC."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and unordered rows, with float tolerance for summation order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{field.name}: {next(p for p in pairs if p[0] != p[1])}"
            )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first and NaN as the string ``NaN``."""
    collected = (df.selectExpr(*columns) if columns else df).collect()
    sorted_rows = sorted(
        collected, key=lambda row: [(v is not None, _is_nan(v), v) for v in row]
    )
    return [
        tuple("NaN" if _is_nan(value) else value for value in row)
        for row in sorted_rows
    ]


def has_rank_near(values: np.ndarray, estimate: float, quantile: float) -> bool:
    """Return whether ``estimate`` is in ``values``, ranked within 1% plus one of ``quantile``."""
    n = len(values)
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = 0.01 * n + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * n <= max_rank + tolerance
    )


def data_files(table: Table) -> set[str]:
    """Return a table's file paths. Spark never reuses names, so equal paths mean unchanged data."""
    return set(table.read().inputFiles())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().rsplit("== Initial Plan ==", 1)[0]


def count_shuffled_string_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count shuffled rows with a string column, such as a trip hash."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        total = sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and ":string" in node.schema().catalogString():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)
