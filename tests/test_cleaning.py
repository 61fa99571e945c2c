"""Tests for trip hash keys, validation rules and derived measures."""

import hashlib
import math
from datetime import datetime, timedelta

import pytest

from farehouse.cleaning.local_time import with_utc_times
from farehouse.cleaning.refine import (
    refine_and_deduplicate_trips,
    prepare_valid_trips,
    refine_trips,
)
from farehouse.cleaning.rules import (
    ACCEPTED_TRIPS,
    QUARANTINED_TRIPS,
    invalid_trips,
    quarantine,
    valid_trips,
)
from farehouse.cleaning.trips import (
    HASH_COLUMN,
    standardize_and_hash_trips,
    with_raw_trip_hash,
)
from farehouse.sources.datasets import read_trips
from farehouse.sources.table import Table
from tests.comparing import rows
from tests.made_up import START, make_edge_case_trips, make_df, make_nth_trip, make_trip


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_hash_key_covers_trip_content_and_ignores_vendor_and_file_month(spark):
    duplicates_df = make_df(
        spark, [make_trip(), make_trip(vendorid=9, month=4, tip_amount=0.0)]
    )
    hash_input = (
        "2024-01-15 08:00:00||2024-01-15 08:12:30||1||2||1||1||1||2.5||14.2||18.3"
    )
    assert (
        rows(standardize_and_hash_trips(duplicates_df), HASH_COLUMN)
        == [(sha256_hex(hash_input),)] * 2
    )


def test_hash_key_serializes_edge_case_values(spark):
    edge_case_trip = make_trip(
        START + timedelta(seconds=0.15),
        lpep_dropoff_datetime=None,
        payment_type=2**31,
        trip_distance=1e-4,
        fare_amount=math.nan,
        total_amount=1.25e7,
    )
    hash_input = "2024-01-15 08:00:00.15||||1||2||||1||1||1.0E-4||NaN||1.25E7"
    assert rows(
        standardize_and_hash_trips(make_df(spark, [edge_case_trip])), HASH_COLUMN
    ) == [(sha256_hex(hash_input),)]


def test_raw_and_standardized_trips_have_same_hash_key(spark):
    raw_df = make_df(spark, make_edge_case_trips())
    assert rows(with_raw_trip_hash(raw_df), HASH_COLUMN) == rows(
        standardize_and_hash_trips(raw_df), HASH_COLUMN
    )


@pytest.mark.parametrize(
    ("changes", "reasons"),
    [
        ({"payment_type": 0, "pulocationid": 999}, None),
        ({"fare_amount": math.nan, "total_amount": math.inf}, None),
        ({"seconds": 0.000001}, None),
        ({"seconds": 0}, "bad_order"),
        ({"lpep_pickup_datetime": None}, "no_pickup_time"),
        ({"trip_type": 2**31, "passenger_count": 2**31}, "no_trip_type,bad_passengers"),
        ({"trip_distance": None, "total_amount": 0.0}, "bad_distance,bad_total"),
    ],
)
def test_trip_is_either_valid_or_rejected_with_all_reasons(spark, changes, reasons):
    raw_df = make_df(spark, [make_trip(**changes)])
    assert valid_trips(raw_df).count() == (reasons is None)
    assert rows(invalid_trips(raw_df), "reasons") == ([(reasons,)] if reasons else [])


@pytest.mark.parametrize(
    ("raw", "measures"),
    [
        (make_trip(), (4.02, 12.5, 19.3, 4.1)),
        (make_trip(seconds=1, trip_distance=1.0), (1.61, 0.02, 4830.0, 4.1)),
        (make_trip(trip_distance=0.001, total_amount=10.0), (0.0, 12.5, 0.0, -4.2)),
        (make_trip(START + timedelta(seconds=0.1), 0.8), (4.02, 0.0, None, 4.1)),
    ],
)
def test_measures_are_derived_from_rounded_values(spark, raw, measures):
    measure_columns = [
        "trip_distance",
        "trip_duration",
        "average_speed",
        "extra_charge",
    ]
    assert rows(prepare_valid_trips(make_df(spark, [raw])), *measure_columns) == [
        measures
    ]


def test_silver_retains_duplicates_and_deduplication_keeps_earliest_month(spark):
    duplicates = [
        make_trip(month=2),
        make_trip(year=2023, month=12),
        make_trip(month=2),
    ]
    raw_df = make_df(
        spark, [*duplicates, make_nth_trip(1), make_nth_trip(2, trip_distance=90.0)]
    )
    assert rows(refine_trips(raw_df), "month") == [(1,), (2,), (2,), (12,)]
    assert rows(refine_and_deduplicate_trips(raw_df), "year", "month") == [
        (2023, 12),
        (2024, 1),
    ]


@pytest.mark.parametrize(
    ("pickup", "dropoff", "seconds"),
    [
        (datetime(2024, 3, 10, 1, 55), datetime(2024, 3, 10, 3, 5), 600),
        (datetime(2024, 3, 10, 1, 55), datetime(2024, 3, 10, 2, 5), 600),
        (datetime(2023, 11, 5, 1, 55), datetime(2023, 11, 5, 1, 5), 600),
        (datetime(2023, 11, 5, 1, 5), datetime(2023, 11, 5, 1, 55), 3000),
        (datetime(2024, 1, 15, 8, 10), datetime(2024, 1, 15, 8, 0), -600),
    ],
)
def test_durations_are_correct_across_dst_transitions(spark, pickup, dropoff, seconds):
    raw_df = make_df(spark, [make_trip(pickup, lpep_dropoff_datetime=dropoff)])
    assert rows(with_utc_times(raw_df), "elapsed_seconds") == [(seconds,)]


def test_quarantine_writes_each_row_to_exactly_one_table(spark, awkward_dir):
    raw_df = read_trips(spark, awkward_dir)
    accepted_table, rejected_table = (
        Table.scratch(spark, spec) for spec in (ACCEPTED_TRIPS, QUARANTINED_TRIPS)
    )
    for _ in range(2):
        quarantine(raw_df, accepted_table, rejected_table)
    assert rows(accepted_table.read()) == rows(valid_trips(raw_df))
    assert rows(
        accepted_table.read().union(rejected_table.read().drop("reasons"))
    ) == rows(raw_df)
