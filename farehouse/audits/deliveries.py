"""Completeness, timeliness and drift audits for monthly source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, stack, when
from pyspark.sql.types import IntegralType, NumericType

from farehouse.cleaning.measures import with_measures
from farehouse.cleaning.refine import OUTLIER_MEASURES, prepare_valid_trips
from farehouse.cleaning.rules import IS_VALID
from farehouse.cleaning.trips import CONTENT_COLUMNS, standardize_trips
from farehouse.functions.months import MONTH_INDEX, PACKED_MONTH, unpack_month
from farehouse.functions.numbers import finite_or_null, is_finite
from farehouse.functions.text import quoted
from farehouse.operators.aggregate import add_running_totals, summarize
from farehouse.operators.outliers import fit_fences, within_fences
from farehouse.operators.quantiles import value_counts
from farehouse.schemas import FILE_MONTH

_PICKUP = "lpep_pickup_datetime"


def load_funnel(raw: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage per month, treating the input as a single batch.

    After fitting the fences, one more scan both counts rows and finds each trip's earliest month.
    """
    fences = fit_fences(prepare_valid_trips(raw), OUTLIER_MEASURES)
    predicates = [
        col("is_valid") & within_fences(fences[:n]) for n in range(len(fences) + 1)
    ]
    stages_passed = sum(when(predicate, 1).otherwise(0) for predicate in predicates)
    trips = standardize_trips(
        raw, [f"{IS_VALID} AS is_valid", "trip_distance AS miles"]
    )
    trips = with_measures(trips).withColumns(
        {"passed": stages_passed, "filed": expr(PACKED_MONTH)}
    )
    month_keys = ["passed", *FILE_MONTH]
    trip_keys = ["passed", *CONTENT_COLUMNS, "miles"]
    counts = trips.groupingSets([month_keys, trip_keys], *trip_keys, *FILE_MONTH).agg(
        *map(
            expr,
            ["grouping(year) = 1 AS is_trip", "min(filed) AS filed", "count(*) AS n"],
        )
    )
    stages = [
        "raw_rows",
        "valid_rows",
        "after_distance",
        "after_duration",
        "silver_rows",
    ]
    return summarize(
        counts.drop(*FILE_MONTH),
        unpack_month("filed"),
        **{
            name: f"sum(if(NOT is_trip AND passed >= {n}, n, 0))"
            for n, name in enumerate(stages)
        },
        fact_rows=f"count_if(is_trip AND passed = {len(predicates)})",
    )


def column_profiles(raw: DataFrame) -> DataFrame:
    """Profile numeric columns per month: nulls, suspect values, exact cardinality, min and max.

    All metrics are derived from per-column value counts, which are computed in a single scan.
    """
    stack_args = []
    for field in raw.schema:
        if isinstance(field.dataType, NumericType) and field.name not in FILE_MONTH:
            column = col(quoted(field.name))
            # Casting 64-bit integers to double can lose precision, so also keep the exact value.
            exact_int = column if isinstance(field.dataType, IntegralType) else lit(0)
            stack_args += [
                lit(field.name),
                column.cast("double"),
                exact_int.cast("bigint"),
            ]
    stack_columns = ["column_name", "value", "whole"]
    unpivoted = raw.select(
        *FILE_MONTH, stack(lit(len(stack_args) // 3), *stack_args).alias(*stack_columns)
    )
    finite_value = finite_or_null("value")
    return summarize(
        summarize(unpivoted, [*FILE_MONTH, *stack_columns], n="count(*)"),
        [*FILE_MONTH, "column_name"],
        row_count="sum(n)",
        nulls="sum(if(value IS NULL, n, 0))",
        non_finite=f"sum(if(NOT {is_finite('value')}, n, 0))",
        zeros="sum(if(value = 0, n, 0))",
        negatives=f"sum(if({finite_value} < 0, n, 0))",
        distinct_values=f"count({finite_value})",
        min_value=f"min({finite_value})",
        max_value=f"max({finite_value})",
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Count each file's rows by the lag between the pickup month and the file month."""
    lag_expr = (
        f"int({MONTH_INDEX} - (year({_PICKUP}) * 12 + month({_PICKUP}))) AS lag_months"
    )
    lag_counts = summarize(raw, [*FILE_MONTH, lag_expr], row_count="count(*)")
    share_expr = "row_count / sum(row_count) OVER (PARTITION BY year, month) AS share"
    return lag_counts.selectExpr("*", share_expr)


def volume_gaps(raw: DataFrame) -> DataFrame:
    """Count pickups for every day of the delivered months and flag low-volume days.

    Volume is low if it is zero or under half the same weekday's mean over the previous four weeks.
    """
    month_start = "make_date(year, month, 1)"
    months = raw.select(*FILE_MONTH).distinct()
    months = months.where("month BETWEEN 1 AND 12 AND year BETWEEN 1 AND 9999")
    calendar = months.selectExpr(
        f"explode(sequence({month_start}, last_day({month_start}))) AS pickup_date"
    )
    daily_counts = summarize(raw, [f"date({_PICKUP}) AS pickup_date"], trips="count(*)")
    baseline_expr = """avg(trips) OVER (PARTITION BY weekday(pickup_date) ORDER BY unix_date(pickup_date)
                                RANGE BETWEEN 28 PRECEDING AND 7 PRECEDING)"""
    return (
        calendar.join(daily_counts, "pickup_date", "left")
        .fillna(0, "trips")
        .selectExpr("*", f"{baseline_expr} AS usual_trips")
        .selectExpr("*", "(trips = 0 OR trips < usual_trips / 2) IS TRUE AS is_low")
    )


def distance_drift(raw: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic for trip distances in consecutive months.

    Only finite, positive distances are included. Large drift shifts the outlier fences.
    """
    eligible_trips = raw.where(f"trip_distance > 0 AND {is_finite('trip_distance')}")
    counts = value_counts(eligible_trips, "trip_distance", FILE_MONTH)
    # Emit each count twice: once for its own month and once as the next month's baseline.
    stack_expr = """stack(2, year, month, copies, 0L,
                       if(month = 12, year + 1, year), if(month = 12, 1, month + 1), 0L, copies)
              AS (year, month, own, earlier)"""
    paired_counts = summarize(
        counts.selectExpr(stack_expr, "trip_distance"),
        [*FILE_MONTH, "trip_distance"],
        own="sum(own)",
        earlier="sum(earlier)",
    )
    cdf_diff_expr = (
        "try_divide(own_so_far, own_total) - try_divide(earlier_so_far, earlier_total)"
    )
    monthly_drift = summarize(
        add_running_totals(
            paired_counts, FILE_MONTH, "trip_distance", ["own", "earlier"]
        ),
        FILE_MONTH,
        n="max(own_total)",
        previous_n="max(earlier_total)",
        drift=f"max(abs({cdf_diff_expr}))",
    )
    return monthly_drift.where("drift IS NOT NULL")
