"""Detect trips whose values are mutually inconsistent even though each passes its outlier check."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from farehouse.cleaning.trips import HASH_COLUMN, ROUTE_COLUMNS
from farehouse.functions.numbers import finite_or_null, is_finite
from farehouse.models.duration import DurationModel
from farehouse.models.tariff import fit_tariffs
from farehouse.operators.columns import derive
from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.quantiles import (
    MEDIAN,
    exact_quantiles,
    compute_quantiles_by,
    value_counts,
)
from farehouse.schemas import FILE_MONTH
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize

# The (actual, expected) columns of each signal. Expected values depend on the trip's other fields.
_SIGNALS = {
    "distance": ("trip_distance", "expected_km"),
    "duration": ("trip_duration", "expected_minutes"),
    "fare": ("fare_amount", "expected_fare"),
}

# For Gaussian noise, the standard deviation is this multiple of the median absolute deviation.
_MAD_TO_SIGMA = 1.4826

# Floor on sigma, so that a 5% difference is never anomalous, however little other trips vary.
_MIN_SIGMA = 0.05

# Fares more than this many sigmas from their expected value are excluded from the tariff fit.
_OUTLIER_SIGMAS = 5

# Sentinel z-score for an infinite or NaN fare.
_IMPOSSIBLE_Z = 999


def score_trips(trips: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each trip against its expected distance (from its route), duration (from its distance,
    hour and zones) and fare (from the month's tariff).

    Each ``<signal>_z`` is a robust z-score of the log ratio of actual to expected, or null if there
    is no expected value. ``score`` is the Euclidean norm of the three, ``main_signal`` names the
    largest in magnitude, and ``is_anomaly`` flags scores above ``threshold``. Sigmas are estimated
    from medians, so that extreme values stand out instead of inflating the scale.
    """
    actual_columns = [actual for actual, _ in _SIGNALS.values()]
    input_columns = [*FILE_MONTH, *ROUTE_COLUMNS, "pickup_datetime", *actual_columns]
    input_df = materialize(
        trips.selectExpr(f"{HASH_COLUMN} AS trip_id", *input_columns)
    )
    expected_df = materialize(_add_expected_values(input_df))

    residuals = {name: _log_ratio(*pair) for name, pair in _SIGNALS.items()}
    # Exclude trips at their route's median, which say nothing about the spread around it.
    route_residual = f"nullif({_log_ratio('trip_distance', 'route_km')}, 0)"
    sigma_inputs = [
        route_residual,
        _log_ratio("trip_distance", "zone_km"),
        residuals["duration"],
        residuals["fare"],
    ]
    sigma_jobs = [
        partial(_estimate_sigma, expected_df, residual) for residual in sigma_inputs
    ]
    route_sigma, zone_sigma, duration_sigma, fare_sigma = run_concurrently(
        trips.sparkSession, sigma_jobs
    )
    # Widen sigma as the expected distance relies more on the zone-level estimate.
    distance_sigma = f"hypot({route_sigma}, {zone_sigma} / route_trips)"
    sigmas = {
        "distance": distance_sigma,
        "duration": duration_sigma,
        "fare": fare_sigma,
    }
    z_scores = {
        f"{name}_z": f"round({residual} / {sigmas[name]}, 3)"
        for name, residual in residuals.items()
    }
    z_scores["fare_z"] = (
        f"if({is_finite('fare_amount')}, {z_scores['fare_z']}, {_IMPOSSIBLE_Z})"
    )

    norm = f"sqrt({' + '.join(f'pow(zeroifnull({name}), 2)' for name in z_scores)})"
    magnitudes = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in _SIGNALS
    )
    return derive(expected_df, z_scores).selectExpr(
        "trip_id",
        *input_columns,
        *[f"round({expected}, 2) AS {expected}" for _, expected in _SIGNALS.values()],
        *z_scores,
        f"{norm} AS score",
        f"if({norm} > 0, greatest({magnitudes}).name, NULL) AS main_signal",
        f"{norm} > {float(threshold)!r}D AS is_anomaly",
    )


def _log_ratio(actual: str, expected: str) -> str:
    """Return SQL for the log ratio, adding 1 to both sides to dampen very small values."""
    return finite_or_null(f"log1p({actual}) - log1p({expected})")


def _compute_median(rows: DataFrame, value_expr: str) -> float:
    """Compute the median to four decimal places, which needs only one histogram pass."""
    scaled_df = rows.selectExpr(f"round(100 * ({value_expr}), 2) AS value")
    return (exact_quantiles(scaled_df, "value", [MEDIAN])[0] or 0) / 100


def _estimate_sigma(rows: DataFrame, gap: str) -> str:
    """Return a robust standard deviation of the residual expression ``gap`` as a SQL literal."""
    return f"{max(_MAD_TO_SIGMA * _compute_median(rows, f'abs({gap})'), _MIN_SIGMA)!r}D"


def _add_expected_values(trips: DataFrame) -> DataFrame:
    """Add the expected distance, duration and fare.

    Expected distance is the route median, shrunk towards the zone-level estimate with weight
    ``1 / route_trips``.
    """

    def compute_median_distances(name: str, group_by: Sequence[str]) -> DataFrame:
        counts = value_counts(trips, "trip_distance", group_by)
        medians_df = compute_quantiles_by(
            counts, "trip_distance", {f"{name}_km": MEDIAN}, group_by
        )
        return broadcast_if_small(
            materialize(medians_df.withColumnRenamed("n", f"{name}_trips"))
        )

    groupings = {
        "route": ROUTE_COLUMNS,
        "pickup": ROUTE_COLUMNS[:1],
        "dropoff": ROUTE_COLUMNS[1:],
    }
    fit_jobs = [partial(DurationModel.fit, trips), partial(_fit_robust_tariffs, trips)]
    fit_jobs += [
        partial(compute_median_distances, *grouping) for grouping in groupings.items()
    ]
    model, tariffs, *distance_lookups = run_concurrently(trips.sparkSession, fit_jobs)
    df = model.predict(trips).withColumnRenamed("predicted_minutes", "expected_minutes")
    for join_keys, lookup_df in zip(groupings.values(), distance_lookups):
        df = df.join(lookup_df, list(join_keys), "left")
    df = derive(
        _add_expected_fare(df, tariffs), {"zone_km": "sqrt(pickup_km * dropoff_km)"}
    )
    smoothed_km = (
        "expm1(log1p(route_km) + (log1p(zone_km) - log1p(route_km)) / route_trips)"
    )
    return derive(df, {"expected_km": smoothed_km})


def _fit_robust_tariffs(trips: DataFrame) -> DataFrame:
    """Fit tariffs to fares near the median, then refit to the inliers of that first fit."""
    median_fare = (
        f"expm1({_compute_median(trips, finite_or_null('log1p(fare_amount)'))!r}D)"
    )
    expected_df = derive(trips, {"expected_fare": median_fare})
    residual = _log_ratio(*_SIGNALS["fare"])
    for _ in range(2):
        inliers = expected_df.where(
            f"abs({residual}) <= {_OUTLIER_SIGMAS} * {_estimate_sigma(expected_df, residual)}"
        )
        tariffs = broadcast_if_small(materialize(fit_tariffs(inliers)))
        expected_df = _add_expected_fare(trips, tariffs)
    return tariffs


def _add_expected_fare(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    fare_expr = "base_fare + per_km * trip_distance + per_minute * trip_duration"
    return derive(
        trips.join(tariffs, list(FILE_MONTH), "left"), {"expected_fare": fare_expr}
    )
