"""Report tests not covered by the SQL comparisons: persisted star schemas, ties and approximations."""

import random
from datetime import datetime, timedelta

import pytest

from farehouse.cleaning.lookups import PAYMENT
from farehouse.cleaning.refine import refine_and_deduplicate_trips
from farehouse.cleaning.trips import RAW_CONTENT_COLUMNS
from farehouse.plans.star import Star
from farehouse.reports import business, operations, queries
from farehouse.sources.datasets import read_lookup, read_trips
from tests.comparing import connect, has_rank_near, rows
from tests.made_up import make_df, make_nth_trip, make_trip


def test_revenues_equal_to_the_cent_have_same_rank(spark, awkward_dir):
    fares = [(1, 0.1), (1, 0.2), (2, 0.3), (44, 0.29), (44, float("nan"))]
    trips = [
        make_nth_trip(n, payment_type=code, fare_amount=fare)
        for n, (code, fare) in enumerate(fares)
    ]
    lookups = {PAYMENT: read_lookup(spark, awkward_dir, PAYMENT)}
    report_df = business.fare_by_payment(Star.preview(make_df(spark, trips), lookups))
    assert rows(report_df, "payment_type", "place") == [
        (None, 3),
        ("Card", 1),
        ("Cash", 1),
    ]


def test_peak_concurrent_trips_matches_brute_force_count(spark):
    rng = random.Random(3)
    midnight = datetime(2024, 1, 2)
    step = timedelta(seconds=20)
    starts = [midnight + rng.randint(-40, 40) * step for _ in range(80)]
    intervals = [(start, start + rng.randint(1, 30) * step) for start in starts]
    intervals += [
        (midnight, datetime(2024, 1, 5)),
        (datetime(2024, 1, 4), datetime(2024, 1, 6)),
    ]
    trips = [
        make_trip(start, lpep_dropoff_datetime=end, pulocationid=n)
        for n, (start, end) in enumerate(intervals)
    ]

    daily_peaks = {}
    for pickup_time in sorted(start for start, _ in intervals):
        concurrent_trips = sum(start <= pickup_time < end for start, end in intervals)
        if concurrent_trips > daily_peaks.get(pickup_time.date(), (0,))[0]:
            daily_peaks[pickup_time.date()] = (concurrent_trips, pickup_time)

    actual_df = operations.peak_concurrent_trips(
        refine_and_deduplicate_trips(make_df(spark, trips), fences=[])
    )
    assert rows(actual_df) == [(day, *peak) for day, peak in daily_peaks.items()]


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_distinct_trips_are_estimated_within_three_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    content_columns = ", ".join(RAW_CONTENT_COLUMNS)
    exact_counts_sql = f"""SELECT count(DISTINCT ({content_columns})) FILTER ([year, month] = $1),
                       count(DISTINCT ({content_columns}))
                FROM trip_records WHERE [year, month] <= $1"""
    with connect(data_dir) as connection:
        for row in queries.distinct_trips_approx(spark, data_dir).collect():
            expected = connection.execute(
                exact_counts_sql, [[row.year, row.month]]
            ).fetchone()
            assert (row.month_trips, row.trips_so_far) == pytest.approx(
                expected, rel=0.03
            )


def test_fare_percentiles_are_within_rank_error(spark, large_dir):
    group_columns = ["pulocationid", "year", "month"]
    fares_pdf = (
        read_trips(spark, large_dir).select(*group_columns, "fare_amount").toPandas()
    )
    groups = fares_pdf[fares_pdf.fare_amount > 0].groupby(group_columns).fare_amount
    for row in queries.fare_percentiles_approx(spark, large_dir).collect():
        group_fares = groups.get_group(row[:3]).values
        assert all(
            has_rank_near(group_fares, row[f"p{p}"], p / 100) for p in (50, 90, 99)
        )
