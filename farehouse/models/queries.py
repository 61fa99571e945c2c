"""Entry points that fit each model to the trips in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.cleaning.refine import refine_and_deduplicate_trips
from farehouse.models import anomalies, demand, duration, network, payment, tariff
from farehouse.sources.datasets import read_trips


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each month's effective tariff to the cleaned trips."""
    return tariff.fit_tariffs(refine_and_deduplicate_trips(read_trips(spark, data_dir)))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest month's trip durations from earlier months."""
    return duration.predict_latest_month(
        refine_and_deduplicate_trips(read_trips(spark, data_dir))
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned trip on how inconsistent its route, distance, duration and fare are."""
    return anomalies.score_trips(
        refine_and_deduplicate_trips(read_trips(spark, data_dir))
    )


def impute_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict payment codes for trips missing one, and for the latest month as a holdout set."""
    return payment.impute_and_evaluate(read_trips(spark, data_dir)).select(
        "lpep_pickup_datetime",
        "pulocationid",
        "dolocationid",
        "tip_amount",
        "total_amount",
        "year",
        "month",
        "payment_type",
        "predicted_payment",
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's daily pickups in the latest month from earlier months."""
    return demand.forecast_latest_month(read_trips(spark, data_dir))


def cluster_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return demand.cluster_zones(read_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank, the long-run share of cabs in each zone."""
    return network.rank_zones(read_trips(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones over observed routes."""
    return network.find_fastest_paths(read_trips(spark, data_dir))
