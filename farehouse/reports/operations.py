"""Operational reports on fleet demand by time and location.

These reports take refined trips (one row per trip) with their natural keys, so they also cover
zones that are missing from the lookup. Dates and hours use wall-clock time.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame

from farehouse.cleaning.trips import ROUTE_COLUMNS
from farehouse.functions.numbers import finite_or_null, finite_sum
from farehouse.functions.times import as_wall_clock
from farehouse.operators.aggregate import summarize
from farehouse.operators.quantiles import MEDIAN, compute_quantiles_by, value_counts

_PICKUP = as_wall_clock("pickup_datetime")
_DROPOFF = as_wall_clock("dropoff_datetime")


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Aggregate demand, overall speed and mean extra charge by weekday (1 is Monday) and hour."""
    return summarize(
        trips,
        [f"weekday({_PICKUP}) + 1 AS weekday", f"hour({_PICKUP}) AS pickup_hour"],
        trips="count(*)",
        passengers="sum(passenger_count)",
        speed_kmh="try_divide(sum(trip_distance), sum(trip_duration) / 60)",
        avg_extra_charge=f"avg({finite_or_null('extra_charge')})",
    )


def route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p90 duration in minutes and the median distance per route."""
    group_cols = [*ROUTE_COLUMNS, "is_time"]
    unpivot_expr = (
        "stack(2, true, trip_duration, false, trip_distance) AS (is_time, value)"
    )
    counts = value_counts(
        trips.selectExpr(*ROUTE_COLUMNS, unpivot_expr), "value", group_cols
    )
    return summarize(
        compute_quantiles_by(
            counts, "value", {"p50": MEDIAN, "p90": Fraction(9, 10)}, group_cols
        ),
        ROUTE_COLUMNS,
        trips="max(n)",
        median_minutes="max(p50) FILTER (WHERE is_time)",
        p90_minutes="max(p90) FILTER (WHERE is_time)",
        median_km="max(p50) FILTER (WHERE NOT is_time)",
    )


def rolling_zone_revenue(trips: DataFrame) -> DataFrame:
    """Compute daily trips and revenue per pickup zone, with rolling seven-calendar-day totals."""
    daily_df = summarize(
        trips,
        ["pickup_zone_id", f"date({_PICKUP}) AS pickup_date"],
        trips="count(*)",
        total_revenue=finite_sum("total_amount"),
    )
    window_spec = (
        "PARTITION BY pickup_zone_id ORDER BY unix_date(pickup_date) RANGE 6 PRECEDING"
    )
    return daily_df.selectExpr(
        "*",
        f"sum(trips) OVER ({window_spec}) AS trips_7d",
        f"sum(total_revenue) OVER ({window_spec}) AS revenue_7d",
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Find each day's peak trip concurrency, measured at pickup times, and when it first occurred.

    A global running sum over all pickups and drop-offs would run in a single task. Instead, each
    interval is reduced to its ``net`` change and its ``peak`` relative to its starting count.
    These partial aggregates are mergeable, so timestamps roll up to minutes and minutes to days.
    """
    events = trips.selectExpr(
        f"stack(2, {_PICKUP}, 1L, {_DROPOFF}, -1L) AS (start, change)"
    )
    per_timestamp = summarize(
        events,
        ["start"],
        net="sum(change)",
        peak="if(max(change) > 0, sum(change), NULL)",
        peak_time="start",
    )
    per_minute = _merge_intervals(
        per_timestamp, ["date(start)", "hour(start)", "minute(start)"]
    )
    per_day = _merge_intervals(per_minute, ["date(start)"]).selectExpr(
        "date(start) AS pickup_date",
        "sum(net) OVER (ORDER BY start) - net + peak AS peak_trips",
        "peak_time",
    )
    return per_day.where("peak_trips IS NOT NULL")


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        weekday_hour_profile,
        route_duration_percentiles,
        rolling_zone_revenue,
        peak_concurrent_trips,
    )
}


def _merge_intervals(intervals: DataFrame, group_exprs: list[str]) -> DataFrame:
    """Roll up consecutive intervals into coarser ones. ``peak`` is null if there are no pickups."""
    keys = [f"_key{i}" for i in range(len(group_exprs))]
    keyed_df = intervals.selectExpr(
        "*", *[f"{sql} AS {key}" for sql, key in zip(group_exprs, keys)]
    )
    running_total = f"sum(net) OVER (PARTITION BY {', '.join(keys)} ORDER BY start)"
    return summarize(
        keyed_df.selectExpr("*", f"{running_total} - net + peak AS height"),
        keys,
        start="min(start)",
        net="sum(net)",
        peak="max(height)",
        peak_time="min(if(height IS NULL, NULL, struct(-height, peak_time))).peak_time",
    ).drop(*keys)
