"""Audits for duplicate trips and reissued files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.cleaning.rules import valid_trips
from farehouse.cleaning.trips import (
    HASH_COLUMN,
    RAW_CONTENT_COLUMNS,
    RAW_RIDE_KEY,
    with_raw_trip_hash,
)
from farehouse.functions.months import PERIOD, in_months
from farehouse.functions.numbers import finite_sum
from farehouse.operators.aggregate import summarize
from farehouse.operators.months import list_months
from farehouse.schemas import FILE_MONTH


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Return one row per duplicated trip, summarizing its source files and vendors."""
    source_counts = summarize(
        with_raw_trip_hash(raw), [HASH_COLUMN, *FILE_MONTH, "vendorid"], n="count(*)"
    )
    # Nearly all trips are unique. Filtering them out first keeps the distinct counts cheap.
    counts_with_totals = source_counts.selectExpr(
        "*", f"sum(n) OVER (PARTITION BY {HASH_COLUMN}) AS all_copies"
    )
    return summarize(
        counts_with_totals.where("all_copies > 1"),
        [HASH_COLUMN],
        copies="sum(n)",
        file_count="count(DISTINCT year, month)",
        vendor_count="count(DISTINCT vendorid)",
        first_period=f"min({PERIOD})",
        last_period=f"max({PERIOD})",
    )


def reissue_differences(original: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return trips whose row count differs between a month's original and reissued files.

    A correction changes the content hash, so it appears as one withdrawn and one added trip.
    """
    trip_keys = [*FILE_MONTH, HASH_COLUMN]
    old_trips = with_raw_trip_hash(original.where(in_months(list_months(reissued))))
    new_trips = with_raw_trip_hash(reissued)
    counts = summarize(
        old_trips.selectExpr(*trip_keys, "false AS is_new").union(
            new_trips.selectExpr(*trip_keys, "true")
        ),
        trip_keys,
        old_copies="count_if(NOT is_new)",
        new_copies="count_if(is_new)",
    )
    status_expr = "CASE 0 WHEN old_copies THEN 'added' WHEN new_copies THEN 'withdrawn' ELSE 'recounted'"
    return counts.where("old_copies != new_copies").selectExpr(
        "*", f"{status_expr} END AS status"
    )


def corrected_rides(original: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return rides, keyed by timestamps and zones, whose valid record is replaced in a reissue.

    Silver keeps the old record and inserts the new one, so ``withdrawn_revenue`` is counted in
    addition to ``corrected_revenue``. Duplicate records are counted once.
    """
    record_keys = [*FILE_MONTH, *RAW_CONTENT_COLUMNS]
    old_trips = valid_trips(original.where(in_months(list_months(reissued))))
    new_trips = valid_trips(reissued)
    combined = old_trips.selectExpr(*record_keys, "false AS is_new").union(
        new_trips.selectExpr(*record_keys, "true")
    )
    records = summarize(
        combined, record_keys, added="every(is_new)", withdrawn="NOT any(is_new)"
    )
    rides = summarize(
        records.where("added OR withdrawn"),
        [*FILE_MONTH, *RAW_RIDE_KEY],
        withdrawn_records="count_if(withdrawn)",
        corrected_records="count_if(added)",
        withdrawn_revenue=finite_sum("if(withdrawn, total_amount, 0D)"),
        corrected_revenue=finite_sum("if(added, total_amount, 0D)"),
    )
    return rides.where("withdrawn_records > 0 AND corrected_records > 0")
