"""The eleven validation rules for raw trips.

The rules check completeness and basic validity, not plausibility: unknown codes, totals below
the fare and NaN amounts all pass. Integers outside the 32-bit range are treated as missing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from farehouse.functions.numbers import INT_MAX, fits_int
from farehouse.schemas import FILE_MONTH, RAW_TRIP, STRING, columns
from farehouse.session import run_concurrently
from farehouse.sources.table import Table, TableSpec

_PICKUP = "lpep_pickup_datetime"
_DROPOFF = "lpep_dropoff_datetime"

# Maps each rejection reason to the SQL predicate that a valid row must satisfy.
VALIDATION_RULES = {
    "no_pickup_time": f"{_PICKUP} IS NOT NULL",
    "no_dropoff_time": f"{_DROPOFF} IS NOT NULL",
    "no_pickup_zone": "pulocationid IS NOT NULL",
    "no_dropoff_zone": "dolocationid IS NOT NULL",
    "no_payment": fits_int("payment_type"),
    "no_trip_type": fits_int("trip_type"),
    "bad_passengers": f"passenger_count > 0 AND passenger_count <= {INT_MAX}",
    "bad_distance": "trip_distance > 0",
    "bad_fare": "fare_amount > 0",
    "bad_total": "total_amount > 0",
    "bad_order": f"coalesce({_DROPOFF} > {_PICKUP}, true)",
}

IS_VALID = " AND ".join(VALIDATION_RULES.values())

# Comma-separated names of all rules a row fails; an empty string for a valid row.
REJECTION_REASONS = "concat_ws(',', {})".format(
    ", ".join(
        f"if({predicate}, NULL, '{reason}')"
        for reason, predicate in VALIDATION_RULES.items()
    )
)

ACCEPTED_TRIPS = TableSpec(RAW_TRIP, FILE_MONTH)
QUARANTINED_TRIPS = TableSpec(columns(RAW_TRIP, reasons=STRING), FILE_MONTH)


def valid_trips(raw: DataFrame) -> DataFrame:
    """Return the rows that pass all validation rules, unchanged."""
    return raw.where(IS_VALID)


def invalid_trips(raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their rejection ``reasons``."""
    return raw.where(f"({IS_VALID}) IS NOT TRUE").selectExpr(
        "*", f"{REJECTION_REASONS} AS reasons"
    )


def quarantine(raw: DataFrame, accepted: Table, rejected: Table) -> None:
    """Write valid and invalid rows to separate tables so rejected rows can be inspected and fixed.

    Each write overwrites only the month partitions it has rows for, so reruns are idempotent.
    """
    write_accepted = partial(accepted.replace_partitions, valid_trips(raw))
    write_rejected = partial(rejected.replace_partitions, invalid_trips(raw))
    run_concurrently(raw.sparkSession, [write_accepted, write_rejected])
