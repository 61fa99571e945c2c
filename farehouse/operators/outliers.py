"""Outlier filtering with Tukey fences: keep values in ``[Q1 - k*IQR, Q3 + k*IQR]``.

When filters are chained over several columns, each column's quartiles are computed on the rows
that passed the previous filters. Nulls are always filtered out.

Exact chains scan the data once to count each distinct combination of values. Low-precision
measures have far fewer combinations than rows, and all quartiles are derived from those counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from farehouse.functions.numbers import is_finite
from farehouse.functions.text import quoted
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
    compute_quantiles_by,
    sketch_quantiles,
    value_counts,
)
from farehouse.sources.scratch import cached, materialize

TUKEY_FACTOR = 1.5

_QUARTILE_FRACTIONS = list(QUARTILES.values())
_weighted_quartiles = partial(
    exact_quantiles, fractions=_QUARTILE_FRACTIONS, weight="_copies"
)


@dataclass(frozen=True)
class Fence:
    """Quartiles and outlier bounds for one column. All four are None if it had no values."""

    column: str
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, column: str, q1: float | None, q3: float | None, k: float) -> Fence:
        """Build a fence with bounds ``k`` interquartile ranges beyond the quartiles."""
        if q1 is None or q3 is None:
            return cls(column)
        return cls(column, q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))


def within_fences(fences: Iterable[Fence]) -> Column:
    """Build a predicate for rows within all fences, with a single range check per column."""
    fences_by_column: dict[str, list[Fence]] = {}
    for fence in fences:
        if fence.lower is None:
            return lit(False)
        fences_by_column.setdefault(fence.column, []).append(fence)
    conditions = [
        col(quoted(column)).between(
            max((fence.lower for fence in column_fences), key=_nan_last_sort_key),
            min((fence.upper for fence in column_fences), key=_nan_last_sort_key),
        )
        for column, column_fences in fences_by_column.items()
    ]
    return reduce(lambda acc, condition: acc & condition, conditions, lit(True))


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    k: float = TUKEY_FACTOR,
    relative_error: float = 0.0,
) -> list[Fence]:
    """Fit the fence chain for one batch. Quartiles are exact unless ``relative_error`` is set."""
    with cached(_prepare_quartile_input(df, columns, relative_error)) as values_df:
        return _fit_chain(values_df, columns, k, _get_quartile_function(relative_error))


def fit_fences_by_batch(
    df: DataFrame,
    columns: Sequence[str],
    batch_expr: str,
    k: float = TUKEY_FACTOR,
    relative_error: float = 0.0,
) -> dict[int, list[Fence]]:
    """Fit chains for a few batches in one scan, keyed by the SQL ``batch_expr``, ascending."""
    batched_df = df.selectExpr(f"{batch_expr} AS _batch", *map(quoted, columns))
    quartile_fn = _get_quartile_function(relative_error)
    with cached(
        _prepare_quartile_input(batched_df, batched_df.columns, relative_error)
    ) as values_df:
        return {
            batch_id: _fit_chain(
                values_df.where(f"_batch = {batch_id:d}"), columns, k, quartile_fn
            )
            for (batch_id,) in sorted(values_df.select("_batch").distinct().collect())
        }


def fit_until_stable(
    df: DataFrame, columns: Sequence[str], k: float = TUKEY_FACTOR
) -> list[list[Fence]]:
    """Refit the exact chain on its inliers until convergence. Return each chain that removed rows."""
    chains: list[list[Fence]] = []
    with cached(_count_combinations(df, columns)) as counts_df:
        inliers_df, count = counts_df, counts_df.count()
        while True:
            chain = _fit_chain(inliers_df, columns, k, _weighted_quartiles)
            inliers_df = counts_df.where(
                within_fences(f for fences in [*chains, chain] for f in fences)
            )
            count, previous_count = inliers_df.count(), count
            if count == previous_count:
                return chains
            chains.append(chain)


def iqr_filter(
    df: DataFrame, column: str, k: float = TUKEY_FACTOR, relative_error: float = 0.0
) -> DataFrame:
    """Drop outliers in one column. NaN and infinite values are dropped before fitting the fence."""
    return iqr_filter_chain(
        df.where(is_finite(quoted(column))), [column], k, relative_error
    )


def iqr_filter_chain(
    df: DataFrame,
    columns: Sequence[str],
    k: float = TUKEY_FACTOR,
    relative_error: float = 0.0,
) -> DataFrame:
    """Drop outliers in each column sequentially, treating the DataFrame as one batch."""
    return df.where(within_fences(fit_fences(df, columns, k, relative_error)))


def iqr_filter_chain_by(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    k: float = TUKEY_FACTOR,
) -> DataFrame:
    """Apply the exact filter chain independently to each group, processing all groups at once."""
    group_cols = list(group_cols)
    bounds_df = None
    conditions = []
    counts_df = inliers_df = materialize(
        _count_combinations(df, [*group_cols, *columns])
    )
    for step, column in enumerate(columns):
        fences_df = compute_fences_by(
            value_counts(inliers_df, column, group_cols, "_copies"),
            column,
            group_cols,
            k,
        )
        fences_df = fences_df.selectExpr(
            *map(quoted, group_cols),
            f"lower_fence AS _lower{step}",
            f"upper_fence AS _upper{step}",
        )
        bounds_df = materialize(
            fences_df if bounds_df is None else bounds_df.join(fences_df, group_cols)
        )
        conditions.append(f"{quoted(column)} BETWEEN _lower{step} AND _upper{step}")
        lookup_df = broadcast_if_small(bounds_df)
        inliers_df = counts_df.join(lookup_df, group_cols).where(
            " AND ".join(conditions)
        )
    return df.join(lookup_df, group_cols).where(" AND ".join(conditions)).to(df.schema)


def compute_fences_by(
    counts_df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    k: float = TUKEY_FACTOR,
) -> DataFrame:
    """Compute each group's count ``n``, exact quartiles and fences from ``value_counts`` output."""
    return _add_fences(
        compute_quantiles_by(counts_df, column, QUARTILES, group_cols), k
    )


def approximate_fences_by(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    relative_error: float,
    k: float = TUKEY_FACTOR,
) -> DataFrame:
    """Compute each group's ``n``, approximate quartiles and fences in one pass over finite values."""
    value = quoted(column)
    sketch_expr = sketch_quantiles(value, _QUARTILE_FRACTIONS, relative_error)
    quartiles_df = summarize(
        df,
        list(map(quoted, group_cols)),
        n=f"count({value})",
        q1=f"{sketch_expr}[0]",
        q3=f"{sketch_expr}[1]",
    )
    return _add_fences(quartiles_df, k)


def summarize_chain_steps(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per chain step, with its bounds and its input and output row counts."""
    row_counts = [
        count_if(within_fences(fences[:n])).alias(f"after{n}")
        for n in range(len(fences) + 1)
    ]
    steps = [
        struct(
            lit(step).alias("step"),
            lit(fence.column).alias("measure"),
            col(f"after{step - 1}").alias("rows_in"),
            lit(fence.q1).cast("double").alias("q1"),
            lit(fence.q3).cast("double").alias("q3"),
            lit(fence.lower).cast("double").alias("lower_fence"),
            lit(fence.upper).cast("double").alias("upper_fence"),
            col(f"after{step}").alias("rows_out"),
        )
        for step, fence in enumerate(fences, start=1)
    ]
    return df.agg(*row_counts).select(inline(array(*steps)))


def _nan_last_sort_key(value: float) -> tuple[bool, float]:
    return math.isnan(value), value


def _count_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return summarize(df, list(map(quoted, columns)), _copies="count(*)")


def _prepare_quartile_input(
    df: DataFrame, columns: Sequence[str], relative_error: float
) -> DataFrame:
    return df.select(*columns) if relative_error else _count_combinations(df, columns)


def _get_quartile_function(
    relative_error: float,
) -> Callable[[DataFrame, str], list[float | None]]:
    if not relative_error:
        return _weighted_quartiles
    return partial(
        approximate_quantiles,
        fractions=_QUARTILE_FRACTIONS,
        relative_error=relative_error,
    )


def _fit_chain(
    df: DataFrame,
    columns: Sequence[str],
    k: float,
    quartile_fn: Callable[[DataFrame, str], list[float | None]],
) -> list[Fence]:
    fences: list[Fence] = []
    for column in columns:
        q1, q3 = quartile_fn(df.where(within_fences(fences)), column)
        fences.append(Fence.around(column, q1, q3, k))
    return fences


def _add_fences(quartiles_df: DataFrame, k: float) -> DataFrame:
    margin = f"{float(k)!r}D * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*", f"q1 - {margin} AS lower_fence", f"q3 + {margin} AS upper_fence"
    )
