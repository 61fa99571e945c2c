"""Tests for row-level SQL expressions."""

import math
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farehouse.functions import months, numbers, text, times
from farehouse.schemas import DOUBLE, INT, STRING, TIMESTAMP_NTZ, columns
from farehouse.session import setting
from tests.made_up import make_df


def evaluate_expression(spark, expression, values, data_type):
    df = make_df(spark, [{"x": value} for value in values], columns(x=data_type))
    return [value for (value,) in df.selectExpr(expression).collect()]


def test_round2_rounds_decimal_ties_away_from_zero(spark):
    values = [1.005, -1.005, 2.675, 0.004, 1e300, math.inf, None]
    expected = [1.01, -1.01, 2.68, 0.0, 1e300, math.inf, None]
    assert evaluate_expression(spark, numbers.round2("x"), values, DOUBLE) == expected


@pytest.mark.parametrize(
    "value", ["id / 1000D", "id * 1.60934D / 100", "id * 4999.995D", "1D / 3 * id"]
)
def test_round2_matches_spark_round_exactly(spark, value):
    df = spark.range(-300_000, 300_000).selectExpr(f"{value} AS x")
    assert df.where(f"string({numbers.round2('x')}) != string(round(x, 2))").isEmpty()


@given(st.lists(st.floats(), min_size=50, max_size=200))
def test_round2_matches_spark_round_for_any_double(spark, values):
    equality_expr = f"string({numbers.round2('x')}) = string(round(x, 2))"
    assert all(evaluate_expression(spark, equality_expr, values, DOUBLE))


def test_to_cents_returns_null_for_corrupt_amounts(spark):
    values = [1.005, -0.005, 1e12, 1.1e12, math.nan, -math.inf, None]
    assert (
        evaluate_expression(spark, numbers.to_cents("x"), values, DOUBLE)
        == [101, -1, 10**14] + [None] * 4
    )


def test_parse_code_accepts_only_integers_with_optional_padding(spark):
    valid_codes = {
        " 7\t": 7,
        "007": 7,
        "+3": 3,
        "-2147483648": -(2**31),
        "\r\n1\x0b": 1,
    }
    invalid_codes = [
        "",
        "x",
        "1.0",
        "1e2",
        "1 2",
        "2147483648",
        "\xa01",
        "1\x01",
        "1\x85",
        "٣",
        None,
    ]
    parsed = evaluate_expression(
        spark, numbers.parse_code("x"), [*valid_codes, *invalid_codes], STRING
    )
    assert parsed == [*valid_codes.values()] + [None] * len(invalid_codes)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_naive_timestamps_are_read_as_utc_in_any_session_time_zone(spark, zone):
    nonexistent_time = datetime(2024, 3, 10, 2, 30)
    ambiguous_time = datetime(2023, 11, 5, 1, 30)
    timestamps = [
        nonexistent_time,
        ambiguous_time,
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    epoch_micros = [
        round((ts - datetime(1970, 1, 1)).total_seconds() * 1e6) for ts in timestamps
    ]
    hour_starts = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    instant_expr = times.as_instant("x")
    with setting(spark, "spark.sql.session.timeZone", zone):
        assert (
            evaluate_expression(
                spark, f"unix_micros({instant_expr})", timestamps, TIMESTAMP_NTZ
            )
            == epoch_micros
        )
        assert (
            evaluate_expression(
                spark, times.as_wall_clock(instant_expr), timestamps, TIMESTAMP_NTZ
            )
            == timestamps
        )
        assert (
            evaluate_expression(spark, times.hour_start("x"), timestamps, TIMESTAMP_NTZ)
            == hour_starts
        )


def test_packed_months_preserve_sort_order_and_round_trip(spark):
    boundary_values = [numbers.INT_MIN, -1, 0, 13, 2024, numbers.INT_MAX]
    pairs = [(year, month) for year in boundary_values for month in boundary_values]
    reversed_rows = [{"year": year, "month": month} for year, month in reversed(pairs)]
    packed_df = make_df(spark, reversed_rows, columns(year=INT, month=INT)).selectExpr(
        f"{months.PACKED_MONTH} AS packed"
    )
    assert (
        packed_df.orderBy("packed").selectExpr(*months.unpack_month("packed")).collect()
        == pairs
    )


def test_name_part_splits_on_slashes_without_trimming(spark):
    names = ["A", "A/B/C", "N/A", "A/", " A / B", "", None]
    expected = [
        ["A", None],
        ["A", "B"],
        ["N", "A"],
        ["A", ""],
        [" A ", " B"],
        ["", None],
        [None] * 2,
    ]
    parts_expr = f"array({text.name_part('x', 0)}, {text.name_part('x', 1)})"
    assert evaluate_expression(spark, parts_expr, names, STRING) == expected
