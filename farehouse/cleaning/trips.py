"""Trip content columns, standardization, hash key generation and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.functions.months import PACKED_MONTH, unpack_month
from farehouse.functions.text import content_hash
from farehouse.functions.times import as_instant
from farehouse.operators.aggregate import summarize
from farehouse.operators.columns import add_row_hash
from farehouse.operators.frames import rebalance, union_all
from farehouse.operators.sieve import split_duplicate_candidates
from farehouse.schemas import DOUBLE, FILE_MONTH, INT, STRING, TIMESTAMP, columns
from farehouse.sources.scratch import materialize

HASH_COLUMN = "deterministic_hash_key"

# Source files have no trip ID, so these columns, in this order, form the natural key.
_CONTENT_COLUMN_SPECS = (
    ("lpep_pickup_datetime", "pickup_datetime", TIMESTAMP),
    ("lpep_dropoff_datetime", "dropoff_datetime", TIMESTAMP),
    ("pulocationid", "pickup_zone_id", INT),
    ("dolocationid", "dropoff_zone_id", INT),
    ("payment_type", "payment_id", INT),
    ("trip_type", "trip_type_id", INT),
    ("passenger_count", "passenger_count", INT),
    ("trip_distance", "trip_distance", DOUBLE),
    ("fare_amount", "fare_amount", DOUBLE),
    ("total_amount", "total_amount", DOUBLE),
)
RAW_CONTENT_COLUMNS = tuple(raw_name for raw_name, _, _ in _CONTENT_COLUMN_SPECS)
CONTENT_COLUMNS = tuple(name for _, name, _ in _CONTENT_COLUMN_SPECS)
ROUTE_COLUMNS = ("pickup_zone_id", "dropoff_zone_id")

# Pickup and dropoff times and zones, which match a reversal or correction to its original trip.
RAW_RIDE_KEY = RAW_CONTENT_COLUMNS[:4]

KEYED_TRIP = columns(
    **{HASH_COLUMN: STRING},
    **{name: dtype for _, name, dtype in _CONTENT_COLUMN_SPECS},
    year=INT,
    month=INT,
)


def standardize_trips(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and cast the content columns, retaining the file month and the ``keep`` columns.

    Timestamps are interpreted as UTC, integers that overflow 32 bits become null, and distance
    stays in miles.
    """
    content_exprs = [
        f"{as_instant(raw_name) if dtype == TIMESTAMP else _maybe_cast_to_int(raw_name, dtype == INT)} AS {name}"
        for raw_name, name, dtype in _CONTENT_COLUMN_SPECS
    ]
    return raw_df.selectExpr(*content_exprs, *FILE_MONTH, *keep)


def with_trip_hash(trips_df: DataFrame) -> DataFrame:
    """Add a content hash key to standardized trips. Must run before converting miles to km."""
    return add_row_hash(trips_df, CONTENT_COLUMNS, HASH_COLUMN)


def standardize_and_hash_trips(
    raw_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Standardize raw trips and add the hash key."""
    return with_trip_hash(standardize_trips(raw_df, keep))


def with_raw_trip_hash(raw_df: DataFrame) -> DataFrame:
    """Add the same hash key as ``standardize_and_hash_trips``, leaving raw columns unchanged."""
    exprs = [
        _maybe_cast_to_int(raw_name, dtype == INT)
        for raw_name, _, dtype in _CONTENT_COLUMN_SPECS
    ]
    return raw_df.selectExpr(f"{content_hash(exprs)} AS {HASH_COLUMN}", "*")


def deduplicate_trips(
    trips_df: DataFrame, key_cols: Sequence[str] = (HASH_COLUMN,)
) -> DataFrame:
    """Return one row per trip, keeping the earliest (year, month) among its duplicates.

    All other columns must be identical across duplicates, as content and measure columns are.
    """
    value_cols = [
        column for column in trips_df.columns if column not in (*key_cols, *FILE_MONTH)
    ]
    aggregations = {column: f"min({column})" for column in value_cols}
    deduplicated_df = summarize(
        trips_df, key_cols, _month=f"min({PACKED_MONTH})", **aggregations
    )
    return deduplicated_df.selectExpr(*key_cols, *value_cols, *unpack_month("_month"))


def deduplicate_with_minimal_shuffle(
    trips_df: DataFrame, key_cols: Sequence[str] = (HASH_COLUMN,)
) -> DataFrame:
    """Deduplicate like ``deduplicate_trips``, but eagerly, shuffling only duplicate candidates.

    The result can be reread without a shuffle, and stays clustered by month if ``trips_df`` is.
    """
    return union_all(split_and_deduplicate_trips(trips_df, key_cols))


def split_and_deduplicate_trips(
    trips_df: DataFrame, key_cols: Sequence[str] = (HASH_COLUMN,)
) -> tuple[DataFrame, DataFrame]:
    """Return the two parts of the ``deduplicate_with_minimal_shuffle`` result separately.

    The first holds the few trips that may share a fingerprint, deduplicated. The second holds the
    remaining trips, which are already unique.
    """
    candidates_df, unique_df = split_duplicate_candidates(trips_df, key_cols)
    return (
        materialize(rebalance(deduplicate_trips(candidates_df, key_cols), FILE_MONTH)),
        unique_df,
    )


def _maybe_cast_to_int(column: str, to_int: bool) -> str:
    return f"try_cast({column} AS INT)" if to_int else column
