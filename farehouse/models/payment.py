"""Impute missing payment codes.

The model is a decision table: it predicts the most frequent code among training trips with the
same features. Tips are recorded only for cashless payments and reversals have their own codes, so
the signs of the amounts are the strongest predictors. Vendor and zone refine the prediction where
there is enough support. Flag, rate code and passenger count are not used because they are missing
whenever the payment code is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from farehouse.functions.months import in_months
from farehouse.operators.aggregate import summarize
from farehouse.operators.columns import derive
from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.months import list_months
from farehouse.sources.scratch import materialize

_MIN_SUPPORT = 30

# Each feature is encoded as an integer, with sentinel values for null and NaN.
_FEATURES = {
    "_tip": "coalesce(int(nanvl(signum(tip_amount), 2)), 3)",
    "_total": "coalesce(int(nanvl(signum(total_amount), 2)), 3)",
    "_vendor": "coalesce(vendorid, 4294967296L)",
    "_zone": "coalesce(pulocationid, 4294967296L)",
}

# Feature sets, from most to least specific.
_BACKOFF_LEVELS = (list(_FEATURES), ["_tip", "_total"])


def predict_payments(training_df: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Add ``predicted_payment`` to raw trips; it is null only if no training row is labelled."""
    labelled_df = derive(training_df.where("payment_type IS NOT NULL"), _FEATURES)
    counts = materialize(
        summarize(labelled_df, [*_FEATURES, "payment_type"], n="count(*)")
    )
    df = derive(raw_trips, _FEATURES)
    prediction_columns = [f"_guess{i}" for i in range(len(_BACKOFF_LEVELS))]
    for features, prediction_column in zip(_BACKOFF_LEVELS, prediction_columns):
        supported_df = _get_most_frequent_code(counts, features).where(
            f"support >= {_MIN_SUPPORT}"
        )
        lookup_df = broadcast_if_small(
            supported_df.selectExpr(*features, f"code AS {prediction_column}")
        )
        df = df.join(lookup_df, features, "left")
    global_mode = _get_most_frequent_code(counts, []).select("code").scalar()
    return df.select(
        *raw_trips.columns,
        coalesce(*prediction_columns, global_mode).alias("predicted_payment"),
    )


def impute_and_evaluate(raw_trips: DataFrame) -> DataFrame:
    """Predict codes for all trips missing one, and for the entire latest month as a holdout set."""
    is_latest_month = in_months(list_months(raw_trips)[-1:])
    scoring_df = raw_trips.where(f"{is_latest_month} OR payment_type IS NULL")
    return predict_payments(raw_trips.where(f"NOT {is_latest_month}"), scoring_df)


def _get_most_frequent_code(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the most frequent code per feature combination, breaking ties by lowest code."""
    code_counts = summarize(counts, [*features, "payment_type"], n="sum(n)")
    mode_expr = "min(struct(-n, payment_type)).payment_type"
    return summarize(code_counts, features, support="sum(n)", code=mode_expr)
