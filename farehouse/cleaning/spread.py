"""Quartiles, IQR fences and outlier detection for trip measures by month or route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.cleaning.measures import TRIP_SECONDS
from farehouse.cleaning.refine import (
    OUTLIER_MEASURES,
    DEFAULT_RELATIVE_ERROR,
    prepare_valid_trips,
)
from farehouse.cleaning.rules import valid_trips
from farehouse.cleaning.trips import ROUTE_COLUMNS, standardize_trips
from farehouse.functions.numbers import is_finite
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.outliers import approximate_fences_by, compute_fences_by
from farehouse.operators.quantiles import value_counts
from farehouse.schemas import FILE_MONTH
from farehouse.sources.scratch import materialize


def monthly_fences(raw: DataFrame) -> DataFrame:
    """Compute exact quartiles, fences and outlier counts per measure and monthly file."""
    group_keys = [*FILE_MONTH, "measure"]
    counts = value_counts(_unpivot_finite_measures(raw), "value", group_keys)
    fences = compute_fences_by(counts, "value", group_keys)
    outlier_count_expr = (
        "sum(if(value < lower_fence OR value > upper_fence, copies, 0))"
    )
    return summarize(
        counts.join(fences, group_keys), fences.columns, outliers=outlier_count_expr
    )


def approximate_fences(
    raw: DataFrame, relative_error: float = DEFAULT_RELATIVE_ERROR
) -> DataFrame:
    """Compute approximate batch-wide quartiles and fences for each measure in a single pass."""
    return approximate_fences_by(
        _unpivot_finite_measures(raw), "value", ["measure"], relative_error
    )


def get_route_durations(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each valid trip's pickup zone, drop-off zone and duration in whole ``seconds``."""
    trips = standardize_trips(valid_trips(raw), keep)
    return trips.selectExpr(*ROUTE_COLUMNS, *keep, f"{TRIP_SECONDS} AS seconds")


def find_route_outliers(raw: DataFrame) -> DataFrame:
    """Return valid trips whose duration is outside the fences for their route."""
    trips = get_route_durations(raw, ["lpep_pickup_datetime"])
    fences = compute_fences_by(
        value_counts(trips, "seconds", ROUTE_COLUMNS), "seconds", ROUTE_COLUMNS
    )
    route_bounds = broadcast_if_small(
        materialize(fences.select(*ROUTE_COLUMNS, "lower_fence", "upper_fence"))
    )
    return trips.join(route_bounds, list(ROUTE_COLUMNS)).where(
        "seconds < lower_fence OR seconds > upper_fence"
    )


def _unpivot_finite_measures(raw: DataFrame) -> DataFrame:
    """Unpivot to one row per valid trip and finite ``measure``.

    Measures are independent: an outlier in one does not affect the others.
    """
    stack_args = ", ".join(f"'{measure}', {measure}" for measure in OUTLIER_MEASURES)
    stack_expr = f"stack({len(OUTLIER_MEASURES)}, {stack_args}) AS (measure, value)"
    return (
        prepare_valid_trips(raw)
        .selectExpr(*FILE_MONTH, stack_expr)
        .where(is_finite("value"))
    )
