"""Measures derived from standardized trips, each rounded to two decimal places."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.functions.numbers import round2
from farehouse.functions.times import seconds_between
from farehouse.operators.columns import derive, block_filter_pushdown

KM_PER_MILE = 1.60934

TRIP_SECONDS = seconds_between("pickup_datetime", "dropoff_datetime")


def convert_distance_to_km(trips: DataFrame) -> DataFrame:
    """Convert ``trip_distance`` from miles to kilometres."""
    return derive(trips, {"trip_distance": round2(f"trip_distance * {KM_PER_MILE}D")})


def with_duration_minutes(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration`` in minutes, ignoring fractional seconds."""
    return derive(trips, {"trip_duration": round2(f"{TRIP_SECONDS} / 60")})


def average_speed(trips: DataFrame) -> DataFrame:
    """Add ``average_speed`` in km/h from rounded distance and duration; null if duration is 0."""
    speed_expr = "try_divide(trip_distance, trip_duration / 60)"
    return derive(trips, {"average_speed": round2(speed_expr)})


def extra_charge(trips: DataFrame) -> DataFrame:
    """Add ``extra_charge``, the total minus the fare. The result may be negative."""
    return derive(trips, {"extra_charge": round2("total_amount - fare_amount")})


def with_measures(trips: DataFrame) -> DataFrame:
    """Convert distance to kilometres and add duration, average speed and extra charge."""
    enriched = extra_charge(
        average_speed(with_duration_minutes(convert_distance_to_km(trips)))
    )
    measure_columns = [
        "trip_distance",
        "trip_duration",
        "average_speed",
        "extra_charge",
    ]
    return block_filter_pushdown(enriched, measure_columns)
