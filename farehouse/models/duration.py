"""Predict trip duration from features known at pickup.

Duration is modelled as a power of the distance, multiplied by one factor each for the hour of the
day, the pickup zone and the drop-off zone. In log space, this is a linear regression plus three
lookup tables of additive effects.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, lit, when, zeroifnull

from farehouse.cleaning.trips import HASH_COLUMN, ROUTE_COLUMNS
from farehouse.functions.months import in_months
from farehouse.functions.times import as_wall_clock
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.months import list_months
from farehouse.schemas import FILE_MONTH
from farehouse.sources.scratch import materialize

_FACTORS = ("time_slot", *ROUTE_COLUMNS)

# Pseudo-count that shrinks each effect towards zero.
_PRIOR_TRIPS = 10

_PICKUP = as_wall_clock("pickup_datetime")
_TIME_SLOT = f"hour({_PICKUP}) + if(weekday({_PICKUP}) >= 5, 24, 0) AS time_slot"


def _bounded_log(column: str) -> str:
    """Return SQL for a clamped logarithm, cast to decimal so sums don't depend on row order."""
    return f"CAST(ln(least(greatest({column}, 0.05D), 1e6)) AS DECIMAL(8, 4))"


@dataclass(frozen=True)
class DurationModel:
    """A fitted model. With no training data, coefficients are None and predictions are null."""

    intercept: float | None
    slope: float | None
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the regression, then each factor on the remaining residuals. Scans ``trips`` once."""
        log_df = trips.selectExpr(
            _TIME_SLOT,
            *ROUTE_COLUMNS,
            f"{_bounded_log('trip_distance')} AS x",
            f"{_bounded_log('trip_duration')} AS y",
        )
        agg_exprs = {
            "n": "count(*)",
            "x": "sum(x)",
            "y": "sum(y)",
            "xx": "sum(x*x)",
            "xy": "sum(x*y)",
        }
        stats_df = materialize(summarize(log_df, _FACTORS, **agg_exprs))
        totals = stats_df.selectExpr(*[f"sum({name})" for name in agg_exprs]).first()
        if totals[0] is None:
            return cls(None, None, {})
        n, x, y, xx, xy = map(Fraction, totals)
        slope = (n * xy - x * y) / (n * xx - x * x) if n * xx != x * x else 0
        intercept = float((y - slope * x) / n)
        slope = float(slope)

        effects = {}
        fitted_sum = f"{intercept!r}D * n + {slope!r}D * x"
        for factor in _FACTORS:
            residual_sum = f"double(sum(CAST(y - ({fitted_sum}) AS DECIMAL(28, 6))))"
            effect_agg = {
                f"{factor}_effect": f"{residual_sum} / (sum(n) + {_PRIOR_TRIPS})"
            }
            effects[factor] = broadcast_if_small(
                materialize(summarize(stats_df, [factor], **effect_agg))
            )
            stats_df = stats_df.join(effects[factor], factor)
            fitted_sum += f" + {factor}_effect * n"
        return cls(intercept, slope, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Hours and zones not seen in training have zero effect."""
        features_df = trips.selectExpr("*", _TIME_SLOT)
        log_minutes = lit(self.intercept) + lit(self.slope) * expr(
            _bounded_log("trip_distance")
        )
        for factor, effect_df in self.effects.items():
            features_df = features_df.join(effect_df, factor, "left")
            log_minutes += zeroifnull(f"{factor}_effect")
        capped_log_minutes = when(log_minutes > 14, 14).otherwise(log_minutes)
        return features_df.select(
            *trips.columns, exp(capped_log_minutes).alias("predicted_minutes")
        )


def predict_latest_month(trips: DataFrame) -> DataFrame:
    """Train on earlier months and return actual and predicted minutes for the latest month."""
    input_columns = [
        *FILE_MONTH,
        *ROUTE_COLUMNS,
        "pickup_datetime",
        "trip_distance",
        "trip_duration",
    ]
    trips = materialize(trips.selectExpr(f"{HASH_COLUMN} AS trip_id", *input_columns))
    is_latest_month = in_months(list_months(trips)[-1:])
    predictions = DurationModel.fit(trips.where(f"NOT {is_latest_month}")).predict(
        trips.where(is_latest_month)
    )
    return predictions.select("trip_id", "trip_duration", "predicted_minutes")
