"""End-to-end cleaning of a batch of raw trips: validate, hash, derive measures, remove outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.cleaning.measures import with_measures
from farehouse.cleaning.rules import valid_trips
from farehouse.cleaning.trips import (
    CONTENT_COLUMNS,
    KEYED_TRIP,
    deduplicate_trips,
    deduplicate_with_minimal_shuffle,
    standardize_and_hash_trips,
    standardize_trips,
    with_trip_hash,
)
from farehouse.operators.outliers import (
    Fence,
    fit_fences,
    iqr_filter_chain,
    iqr_filter_chain_by,
    within_fences,
)
from farehouse.schemas import DOUBLE, columns

# Outlier filters are applied to these measures in order.
OUTLIER_MEASURES = ("trip_distance", "trip_duration", "average_speed")

# Default rank error for approximate quartiles.
DEFAULT_RELATIVE_ERROR = 0.01

REFINED_TRIP = columns(
    KEYED_TRIP, trip_duration=DOUBLE, average_speed=DOUBLE, extra_charge=DOUBLE
)


def prepare_valid_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid trips with their content hash and measures, keeping outliers and duplicates."""
    return with_measures(standardize_and_hash_trips(valid_trips(raw), keep))


def refine_trips(
    raw: DataFrame, keep: Sequence[str] = (), relative_error: float = 0.0
) -> DataFrame:
    """Return a batch's valid trips without outliers. Duplicates are kept and affect quartiles."""
    trips = prepare_valid_trips(raw, keep)
    return iqr_filter_chain(trips, OUTLIER_MEASURES, relative_error=relative_error)


def refine_batches(
    raw: DataFrame, batch_keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Clean multiple batches at once like ``refine_trips``, computing quartiles per batch."""
    return iqr_filter_chain_by(
        prepare_valid_trips(raw, keep), OUTLIER_MEASURES, batch_keys
    )


def refine_and_deduplicate_trips(
    raw: DataFrame, fences: Sequence[Fence] | None = None, in_place: bool = False
) -> DataFrame:
    """Refine and deduplicate a batch for the fact table, keeping each trip's earliest month.

    Deduplication uses the content columns, so the hash is computed only if the caller uses it.
    Pass precomputed ``fences`` to avoid refitting them. Use ``in_place`` when the result will be
    read multiple times; see ``deduplicate_with_minimal_shuffle``.
    """
    trips = standardize_trips(valid_trips(raw))
    if fences is None:
        fences = fit_fences(with_measures(trips), OUTLIER_MEASURES)
    deduplicated = (
        deduplicate_with_minimal_shuffle(trips, CONTENT_COLUMNS)
        if in_place
        else deduplicate_trips(trips, CONTENT_COLUMNS)
    )
    return with_measures(with_trip_hash(deduplicated)).where(within_fences(fences))
