"""Estimate each month's effective tariff: base fare, price per kilometre and price per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.functions.numbers import is_finite
from farehouse.operators.aggregate import summarize
from farehouse.schemas import FILE_MONTH

# Distance and duration are collinear within double precision if 1 - r**2 is below this.
_COLLINEARITY_TOLERANCE = "1e-12"


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Return each month's least-squares tariff and ``rmse``, or nulls if the fit isn't unique.

    All months are fitted in one pass: the normal equations for two predictors need only means and
    covariances, which Spark accumulates in a numerically stable way.
    """
    moments = summarize(
        trips.where(is_finite("fare_amount")),
        FILE_MONTH,
        trips="count(*)",
        km="avg(trip_distance)",
        minutes="avg(trip_duration)",
        fare="avg(fare_amount)",
        km_km="var_pop(trip_distance)",
        min_min="var_pop(trip_duration)",
        fare_fare="var_pop(fare_amount)",
        km_min="covar_pop(trip_distance, trip_duration)",
        km_fare="covar_pop(trip_distance, fare_amount)",
        min_fare="covar_pop(trip_duration, fare_amount)",
    )
    determinant = "(km_km * min_min - km_min * km_min)"
    has_unique_fit = (
        f"trips >= 3 AND {determinant} > {_COLLINEARITY_TOLERANCE} * km_km * min_min"
    )
    slopes = moments.selectExpr(
        "*", f"if({has_unique_fit}, {determinant}, NULL) AS det"
    ).selectExpr(
        "*",
        "(km_fare * min_min - min_fare * km_min) / det AS per_km",
        "(min_fare * km_km - km_fare * km_min) / det AS per_minute",
    )
    residual_variance = "fare_fare - per_km * km_fare - per_minute * min_fare"
    return slopes.selectExpr(
        *FILE_MONTH,
        "trips",
        "fare - per_km * km - per_minute * minutes AS base_fare",
        "per_km",
        "per_minute",
        f"sqrt(if({residual_variance} < 0, 0D, {residual_variance})) AS rmse",
    )
