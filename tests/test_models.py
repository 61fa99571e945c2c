"""Tests for the models, using NumPy reference solutions and held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from farehouse.cleaning.refine import refine_and_deduplicate_trips
from farehouse.models import anomalies, demand, duration, payment, queries, tariff
from farehouse.sources.datasets import read_trips
from tests.comparing import rows
from tests.made_up import (
    make_edge_case_trips,
    make_df,
    make_nth_trip,
    make_trip,
    make_random_trips,
)


def deduplicate_without_outlier_filter(spark, trips):
    return refine_and_deduplicate_trips(make_df(spark, trips), fences=[])


def collect_pickups(raw_df):
    time_exprs = [
        "date(lpep_pickup_datetime) AS day",
        "hour(lpep_pickup_datetime) AS hour",
    ]
    return raw_df.selectExpr("pulocationid", *time_exprs).dropna().toPandas()


@pytest.fixture(scope="module")
def sample_trips(spark, sample_dir):
    return refine_and_deduplicate_trips(read_trips(spark, sample_dir))


def test_tariffs_match_least_squares_fit(sample_trips):
    trips_pdf = sample_trips.toPandas()
    trips_by_month = trips_pdf[np.isfinite(trips_pdf.fare_amount)].groupby(
        ["year", "month"]
    )
    fits = tariff.fit_tariffs(sample_trips).collect()
    assert len(fits) == trips_by_month.ngroups
    for fit in fits:
        month_pdf = trips_by_month.get_group((fit.year, fit.month))
        design_matrix = np.column_stack(
            [np.ones(len(month_pdf)), month_pdf.trip_distance, month_pdf.trip_duration]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, month_pdf.fare_amount)
        assert fit[2:] == pytest.approx(
            [len(month_pdf), *coefficients, np.sqrt(rss / len(month_pdf))], rel=1e-9
        )


@pytest.mark.parametrize(
    "shapes",
    [
        [(1.0, 300), (2.0, 900)],
        [(1.0, 300), (1.0, 600), (1.0, 720)],
        [(1.0, 300), (2.0, 600), (3.0, 900)],
    ],
    ids=["two trips", "one distance", "on a line"],
)
def test_rank_deficient_tariff_fit_returns_nulls(spark, shapes):
    trips = [
        make_trip(seconds=seconds, trip_distance=miles) for miles, seconds in shapes
    ]
    fits_df = tariff.fit_tariffs(deduplicate_without_outlier_filter(spark, trips))
    assert rows(fits_df) == [(2024, 1, len(shapes), None, None, None, None)]


def test_duration_predictions_outperform_median_baseline(sample_trips):
    test_pdf = duration.predict_latest_month(sample_trips).toPandas()
    trips_pdf = sample_trips.toPandas()
    is_test = (trips_pdf.year * 12 + trips_pdf.month).pipe(
        lambda month: month == month.max()
    )
    assert set(test_pdf.trip_id) == set(trips_pdf.deterministic_hash_key[is_test])
    baseline_mae = (
        (test_pdf.trip_duration - trips_pdf.trip_duration[~is_test].median())
        .abs()
        .mean()
    )
    assert (
        test_pdf.trip_duration - test_pdf.predicted_minutes
    ).abs().mean() < 0.4 * baseline_mae


def test_predictions_have_no_target_leakage_and_are_independent_of_partitioning(spark):
    history = make_random_trips(200, [(2023, 12)])
    unseen_features = {"pulocationid": 77, "trip_distance": 0.001}

    def predict(holdout_trips, num_partitions):
        trips_df = deduplicate_without_outlier_filter(
            spark, history + holdout_trips
        ).repartition(num_partitions)
        return rows(duration.predict_latest_month(trips_df), "predicted_minutes")

    predictions = predict([make_trip(), make_trip(**unseen_features)], 1)
    relabeled_trips = [
        make_trip(seconds=9000, fare_amount=90.0),
        make_trip(seconds=60, **unseen_features),
    ]
    assert predict(relabeled_trips, 5) == predictions
    assert all(0 < minutes < 60 for (minutes,) in predictions)


def test_predictions_are_null_without_training_data(spark):
    single_month_trips = [make_trip(), make_nth_trip(1, payment_type=None)]
    durations_df = duration.predict_latest_month(
        deduplicate_without_outlier_filter(spark, single_month_trips)
    )
    assert rows(durations_df, "predicted_minutes") == [(None,)]
    payments_df = payment.impute_and_evaluate(make_df(spark, single_month_trips))
    assert rows(payments_df, "predicted_payment") == [(None,)] * 2


def test_payment_imputation_halves_mode_baseline_errors(spark, sample_dir):
    trips_pdf = read_trips(spark, sample_dir).toPandas()
    is_test = (trips_pdf.year * 12 + trips_pdf.month).pipe(
        lambda month: month == month.max()
    )
    predictions_pdf = queries.impute_payment_type(spark, sample_dir).toPandas()
    assert len(predictions_pdf) == (is_test | trips_pdf.payment_type.isna()).sum()
    test_pdf = predictions_pdf.dropna(subset="payment_type")
    baseline_errors = (
        test_pdf.payment_type != trips_pdf.payment_type[~is_test].mode()[0]
    ).sum()
    assert (
        test_pdf.payment_type != test_pdf.predicted_payment
    ).sum() <= baseline_errors / 2


def test_edge_case_trips_get_payment_codes_seen_in_training(spark):
    train_df = make_df(spark, make_random_trips(200, [(2023, 12)]))
    predictions_df = payment.predict_payments(
        train_df, make_df(spark, make_edge_case_trips())
    )
    assert predictions_df.count() == len(make_edge_case_trips())
    assert set(rows(predictions_df, "predicted_payment")) == {(1,), (2,)}


@pytest.mark.parametrize(("folder", "ratio"), [("sample_dir", 1.1), ("large_dir", 0.4)])
def test_forecast_error_is_within_ratio_of_zone_mean_baseline(
    spark, request, folder, ratio
):
    raw_df = read_trips(spark, request.getfixturevalue(folder))
    test_pdf = demand.forecast_latest_month(raw_df).toPandas()
    first_day = raw_df.selectExpr("min(make_date(year, month, 1))").first()[0]
    test_start = test_pdf.pickup_date.min()
    pickups_pdf = collect_pickups(raw_df)
    train_pdf = pickups_pdf[
        (pickups_pdf.day >= first_day) & (pickups_pdf.day < test_start)
    ]
    zone_means = train_pdf.pulocationid.value_counts() / (test_start - first_day).days
    assert len(test_pdf) == len(zone_means) * pd.Timestamp(test_start).days_in_month
    baseline_sse = (
        (test_pdf.pickups - test_pdf.pulocationid.map(zone_means)) ** 2
    ).sum()
    assert ((test_pdf.pickups - test_pdf.forecast) ** 2).sum() <= ratio * baseline_sse


def test_constant_weekly_seasonality_is_forecast_exactly(spark):
    days = [datetime(2023, 11, 1) + timedelta(days=n) for n in range(92)]
    trips = [
        make_trip(d, year=d.year, month=d.month)
        for d in days
        for _ in range(d.weekday())
    ]
    invalid_trips = [
        make_trip(pulocationid=None),
        make_trip(datetime(2001, 1, 1), pulocationid=5),
    ]
    forecasts = rows(
        demand.forecast_latest_month(make_df(spark, trips + invalid_trips))
    )
    january_days = [date(2024, 1, day) for day in range(1, 32)]
    assert forecasts == [
        (1, day, day.weekday(), pytest.approx(day.weekday())) for day in january_days
    ]


def test_clustering_converges_and_is_deterministic(spark, data_dir):
    raw_df = read_trips(spark, data_dir)
    clustered_df = demand.cluster_zones(raw_df)
    assert rows(clustered_df) == rows(demand.cluster_zones(raw_df.repartition(5)))
    pickups_pdf = collect_pickups(raw_df)
    zones_pdf = clustered_df.toPandas().set_index("pulocationid").sort_index()
    if pickups_pdf.empty:
        assert zones_pdf.empty
        return
    zone_counts = pd.crosstab(pickups_pdf.pulocationid, pickups_pdf.hour)
    cluster_counts = zone_counts.groupby(zones_pdf.cluster_no).sum()
    profiles, centroids = (
        counts.div(counts.sum(axis=1), axis=0).values
        for counts in (zone_counts, cluster_counts)
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(zones_pdf.cluster_no.unique()) == [1, 2, 3, 4]
    assert list(zones_pdf.pickups) == list(zone_counts.sum(axis=1))
    assert list(zones_pdf.distance) == pytest.approx(
        distances[range(len(zones_pdf)), zones_pdf.cluster_no - 1]
    )
    assert list(zones_pdf.distance) == pytest.approx(distances.min(axis=1))


def test_cluster_count_does_not_exceed_distinct_hourly_profiles(spark):
    trips = [make_nth_trip(5, pulocationid=1), make_nth_trip(0, pulocationid=2)]
    trips += [make_nth_trip(5, pulocationid=3)] * 3
    assert rows(demand.cluster_zones(make_df(spark, trips))) == [
        (1, 1, 1, 0.0),
        (2, 1, 2, 0.0),
        (3, 3, 1, 0.0),
    ]


def test_injected_anomalies_are_flagged_with_correct_main_signal(spark):
    defaults = {
        "dolocationid": 1,
        "trip_distance": 1.0,
        "seconds": 330,
        "fare_amount": 7.75,
    }
    injected_anomalies = [
        make_trip(**defaults | {"fare_amount": 21.0}),
        make_trip(**defaults | {"seconds": 1100, "fare_amount": 14.2}),
        make_trip(
            **defaults | {"trip_distance": 4.0, "seconds": 1230, "fare_amount": 21.25}
        ),
    ]
    edge_cases = [
        make_trip(**defaults | {"fare_amount": float("nan")}),
        make_trip(**defaults | {"dolocationid": 99}),
    ]
    trips = make_random_trips(1500, [(2024, 1)]) + injected_anomalies + edge_cases
    scored_df = anomalies.score_trips(deduplicate_without_outlier_filter(spark, trips))
    assert scored_df.where("score >= 0 AND NOT isnan(score)").count() == len(trips)
    assert rows(scored_df.where("is_anomaly"), "main_signal", "fare_amount") == [
        ("distance", 21.25),
        ("duration", 14.2),
        ("fare", 21.0),
        ("fare", "NaN"),
    ]


def test_extreme_fares_are_flagged_with_minimal_effect_on_other_flags(
    spark, sample_dir
):
    trips_df = refine_and_deduplicate_trips(read_trips(spark, sample_dir))
    extreme_fares = [4e5, np.inf, np.nan]
    extreme_df = deduplicate_without_outlier_filter(
        spark, [make_trip(fare_amount=fare) for fare in extreme_fares]
    )
    before_df, after_df = (
        anomalies.score_trips(df) for df in (trips_df, trips_df.unionByName(extreme_df))
    )
    assert before_df.where("distance_z IS NULL").isEmpty()
    flagged_before, flagged_after = (
        set(rows(df.where("is_anomaly"), "trip_id")) for df in (before_df, after_df)
    )
    extreme_ids = set(rows(extreme_df, "deterministic_hash_key"))
    assert extreme_ids <= flagged_after and len(
        flagged_after - extreme_ids ^ flagged_before
    ) < 0.01 * len(flagged_before)


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (queries.predict_trip_duration, "predicted_minutes"),
        (queries.score_trip_anomalies, "score"),
        (queries.forecast_zone_demand, "forecast"),
    ],
)
def test_edge_case_trips_produce_finite_estimates(spark, awkward_dir, query, estimate):
    estimates = query(spark, awkward_dir).select(estimate).toPandas()[estimate]
    assert len(estimates) and (np.isfinite(estimates) & (estimates >= 0)).all()


@pytest.mark.parametrize(
    "query",
    [
        queries.fit_fare_model,
        queries.predict_trip_duration,
        queries.score_trip_anomalies,
        queries.impute_payment_type,
        queries.forecast_zone_demand,
        queries.cluster_zones_by_hour,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
