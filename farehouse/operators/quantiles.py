"""Nearest-rank quantiles (no interpolation): the value at ascending rank ``ceil(fraction * n)``.

Spark's exact percentile holds all distinct values of a group in one task's memory. The exact
functions here avoid that memory cost. Nulls are ignored, and NaN ranks above all numbers.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from farehouse.functions.text import quoted
from farehouse.operators.aggregate import add_running_totals, summarize

MEDIAN = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}

# The initial histogram covers 0 to 128 with bins narrower than 0.01, so one pass resolves typical
# two-decimal measures. Values outside that range are resolved by additional passes.
_NUM_BINS = 2**14
_INITIAL_RANGE = (0.0, 128.0)


def exact_quantiles(
    df: DataFrame, column: str, fractions: Sequence[Fraction], weight: str | None = None
) -> list[float | None]:
    """Compute exact quantiles, each None if there are no values. ``weight`` is a frequency column.

    Executors aggregate the values into a histogram with a fixed number of bins, and only that is
    collected to the driver. If the bin containing the target rank holds multiple distinct values,
    the next pass refines only that bin.
    """
    values_df = df.selectExpr(
        f"double({quoted(column)}) AS value", f"{_weight_expr(weight)} AS copies"
    )
    bins = _build_histogram(values_df.where("value IS NOT NULL"), *_INITIAL_RANGE)
    n = sum(row.copies for row in bins)
    ranks = [max(math.ceil(fraction * n), 1) for fraction in fractions]
    return [_find_value_at_rank(rank, values_df, bins) if n else None for rank in ranks]


def approximate_quantiles(
    df: DataFrame, column: str, fractions: Sequence[Fraction], relative_error: float
) -> list[float | None]:
    """Estimate quantiles in one pass, with a rank error of at most ``relative_error * n``."""
    # The sketch cannot order NaN, so map it to infinity. The exact fallback tells the two apart.
    value_expr = f"nanvl(double({quoted(column)}), double('Infinity'))"
    estimates = df.selectExpr(
        sketch_quantiles(value_expr, fractions, relative_error)
    ).first()[0]
    if estimates is None:
        return [None] * len(fractions)
    return (
        exact_quantiles(df, column, fractions) if math.inf in estimates else estimates
    )


def sketch_quantiles(
    value_expr: str, fractions: Sequence[Fraction], relative_error: float
) -> str:
    """Build a SQL aggregate returning an array of approximate quantiles from a mergeable sketch."""
    fractions_sql = ", ".join(f"{float(fraction)}D" for fraction in fractions)
    # A sketch can reach its full error bound, so use a quarter of the tolerance for headroom.
    return f"percentile_approx({value_expr}, array({fractions_sql}), {math.ceil(4 / relative_error)})"


def value_counts(
    df: DataFrame, column: str, group_cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count each value per group as ``copies``, excluding null values and null group keys."""
    quoted_cols = [quoted(name) for name in (*group_cols, column)]
    non_null_df = df.where(" AND ".join(f"{name} IS NOT NULL" for name in quoted_cols))
    return summarize(non_null_df, quoted_cols, copies=f"sum({_weight_expr(weight)})")


def compute_quantiles_by(
    counts_df: DataFrame,
    column: str,
    fractions: Mapping[str, Fraction],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute each group's count ``n`` and exact quantiles from ``value_counts`` output."""
    rank_conditions = {
        name: f"copies_so_far * {fraction.denominator} >= copies_total * {fraction.numerator}"
        for name, fraction in fractions.items()
    }
    return summarize(
        add_running_totals(counts_df, group_cols, column, ["copies"]).where(
            " OR ".join(rank_conditions.values())
        ),
        [quoted(name) for name in group_cols],
        n="max(copies_total)",
        **{
            name: f"min(if({condition}, {quoted(column)}, NULL))"
            for name, condition in rank_conditions.items()
        },
    )


def _weight_expr(weight: str | None) -> str:
    return quoted(weight) if weight else "1L"


def _build_histogram(values_df: DataFrame, low: float, high: float) -> list[Row]:
    """Return the non-empty bins in ascending order, at most ``_NUM_BINS + 6`` rows."""
    bin_expr = f"""CASE
        WHEN isnan(value) THEN {_NUM_BINS + 3}
        WHEN value = double('Infinity') THEN {_NUM_BINS + 2}
        WHEN value > {high!r}D THEN {_NUM_BINS + 1}
        WHEN value = double('-Infinity') THEN -2
        WHEN value < {low!r}D THEN -1
        ELSE floor((value - {low!r}D) / {high - low!r}D * {_NUM_BINS})
    END AS cell"""
    bins_df = summarize(
        values_df, [bin_expr], copies="sum(copies)", low="min(value)", high="max(value)"
    )
    return sorted(bins_df.collect())


def _find_value_at_rank(rank: int, values_df: DataFrame, bins: list[Row]) -> float:
    while True:
        cumulative_counts = list(accumulate((row.copies for row in bins), initial=0))
        bin_index = bisect_left(cumulative_counts, rank) - 1
        low = bins[bin_index].low
        high = bins[bin_index].high
        if not low < high:
            return low
        rank -= cumulative_counts[bin_index]
        bins = _build_histogram(
            values_df.where(f"value BETWEEN {low!r}D AND {high!r}D"), low, high
        )
