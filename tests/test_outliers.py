"""Tests for quantiles and IQR bounds, using an in-memory sort as the reference."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from farehouse.cleaning import queries
from farehouse.cleaning.refine import OUTLIER_MEASURES, prepare_valid_trips
from farehouse.cleaning.trips import HASH_COLUMN
from farehouse.operators import outliers, quantiles
from farehouse.plans.trip_queries import refine_trips_approx
from farehouse.schemas import DOUBLE, INT, columns
from farehouse.sources.datasets import read_trips
from tests.comparing import has_rank_near, rows
from tests.made_up import make_df

QUANTILE_PROBABILITIES = {
    "low": Fraction(1, 100),
    "q1": Fraction(1, 4),
    "p90": Fraction(9, 10),
}


def create_points_df(spark, pairs):
    return make_df(
        spark, [{"x": x, "y": y} for x, y in pairs], columns(x=DOUBLE, y=DOUBLE)
    )


def compute_exact_quantile(values, probability):
    return np.sort(values)[math.ceil(probability * len(values)) - 1]


def is_within_iqr_bounds(values, q1, q3):
    return values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


@given(st.lists(st.floats(), min_size=1, max_size=40))
@example([1 + n * 2.0**-52 for n in range(50)] + [1e300])
@example([-1.7e308, -1.0, 5e-324, 1e-323, 1.7e308])
@example([math.nan, math.inf, -math.inf, 0.0])
def test_exact_quantiles_handle_arbitrary_doubles(spark, values):
    df = create_points_df(spark, [(value, 1.0) for value in [*values, None]])
    expected = [
        compute_exact_quantile(values, probability)
        for probability in QUANTILE_PROBABILITIES.values()
    ]
    np.testing.assert_equal(
        quantiles.exact_quantiles(df, "x", [*QUANTILE_PROBABILITIES.values()]), expected
    )
    grouped_df = quantiles.compute_quantiles_by(
        quantiles.value_counts(df, "x", ["y"]), "x", QUANTILE_PROBABILITIES, ["y"]
    )
    np.testing.assert_equal(list(grouped_df.first()), [1.0, len(values), *expected])


def test_approximate_quantiles_rank_nan_above_infinity(spark):
    df = create_points_df(
        spark, [(1.0, 0.0), (math.inf, 0.0), (math.nan, 0.0), (math.nan, 0.0)]
    )
    actual = quantiles.approximate_quantiles(
        df, "x", [Fraction(n, 4) for n in (1, 2, 3)], 0.01
    )
    np.testing.assert_equal(actual, [1.0, math.inf, math.nan])


@pytest.mark.parametrize(
    ("values", "dropped"),
    [
        ([1, 2, 3, 4, 5, 6, 7, 12], []),
        ([1, 2, 3, 4, 5, 6, 7], [12.01]),
        ([5] * 7, [6]),
        ([1, 2], [None, math.nan, math.inf, -math.inf]),
        ([], [None]),
    ],
)
@pytest.mark.parametrize("relative_error", [0, 0.01])
def test_iqr_bounds_are_inclusive(spark, values, dropped, relative_error):
    df = create_points_df(spark, [(value, 0.0) for value in values + dropped])
    filtered_df = outliers.iqr_filter(df, "x", relative_error=relative_error)
    assert rows(filtered_df, "x") == [(value,) for value in values]


def test_iqr_filter_chain_applies_filters_sequentially(spark):
    df = create_points_df(
        spark, [(n, n) for n in range(1, 8)] + [(8, 13), (100, 14), (101, 15)]
    )
    assert outliers.iqr_filter_chain(df, ["x", "y"]).count() == 7
    assert outliers.iqr_filter_chain(df, ["y", "x"]).count() == 8


def test_grouped_iqr_filter_chain_matches_filtering_each_group(spark):
    rng = np.random.default_rng(1)
    records = [
        {"g": g, "x": rng.lognormal(g), "y": rng.normal()} for g in [0, 1, 1, 3] * 60
    ]
    df = make_df(
        spark, [*records, {"g": 4, "x": 1.0}], columns(g=INT, x=DOUBLE, y=DOUBLE)
    )
    per_group_dfs = [
        outliers.iqr_filter_chain(df.where(f"g = {g}"), ["x", "y"])
        for g in (0, 1, 3, 4)
    ]
    grouped_df = outliers.iqr_filter_chain_by(df, ["x", "y"], ["g"])
    assert rows(grouped_df) == [
        row for group_df in per_group_dfs for row in rows(group_df)
    ]


def test_iqr_filter_until_stable_matches_pandas_reference(spark, data_dir):
    valid_df = prepare_valid_trips(read_trips(spark, data_dir))
    null_flag_exprs = [
        f"{measure} IS NULL AS no_{measure}" for measure in OUTLIER_MEASURES
    ]
    trips_pdf, iterations = valid_df.selectExpr("*", *null_flag_exprs).toPandas(), 0
    while True:
        previous_count = len(trips_pdf)
        for measure in OUTLIER_MEASURES:
            values = trips_pdf[measure][~trips_pdf[f"no_{measure}"]]
            if len(values):
                q1 = compute_exact_quantile(values, 0.25)
                q3 = compute_exact_quantile(values, 0.75)
                trips_pdf = trips_pdf[is_within_iqr_bounds(trips_pdf[measure], q1, q3)]
        if len(trips_pdf) == previous_count:
            break
        iterations += 1
    converged_df = queries.iqr_filter_until_stable(spark, data_dir)
    assert rows(converged_df, HASH_COLUMN, "rounds") == [
        (key, iterations) for key in sorted(trips_pdf[HASH_COLUMN])
    ]


def test_approximate_quartiles_are_within_rank_error(spark, large_dir):
    trips_pdf = (
        prepare_valid_trips(read_trips(spark, large_dir))
        .select(*OUTLIER_MEASURES)
        .toPandas()
    )
    for row in queries.quartile_fences_approx(spark, large_dir).collect():
        values = trips_pdf[row.measure][np.isfinite(trips_pdf[row.measure])]
        assert has_rank_near(values, row.q1, 0.25) and has_rank_near(
            values, row.q3, 0.75
        )
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)


def test_approximate_iqr_filter_chain_keeps_exactly_the_trips_within_bounds(
    spark, sample_dir
):
    trips_pdf = remaining_pdf = refine_trips_approx(spark, sample_dir).toPandas()
    for prefix, measure in zip(("distance", "duration", "speed"), OUTLIER_MEASURES):
        (q1,), (q3,) = (
            trips_pdf[f"{prefix}_q1"].unique(),
            trips_pdf[f"{prefix}_q3"].unique(),
        )
        assert has_rank_near(remaining_pdf[measure], q1, 0.25) and has_rank_near(
            remaining_pdf[measure], q3, 0.75
        )
        remaining_pdf = remaining_pdf[
            is_within_iqr_bounds(remaining_pdf[measure], q1, q3)
        ]
    assert list(trips_pdf.index[trips_pdf.kept]) == list(remaining_pdf.index)
