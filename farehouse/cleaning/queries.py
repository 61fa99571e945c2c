"""Entry points that run each cleaning step on the trips in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.cleaning import rules, spread
from farehouse.cleaning.local_time import with_utc_times
from farehouse.cleaning.measures import with_measures
from farehouse.cleaning.refine import OUTLIER_MEASURES, prepare_valid_trips
from farehouse.cleaning.trips import (
    HASH_COLUMN,
    standardize_and_hash_trips,
    standardize_trips,
    with_raw_trip_hash,
)
from farehouse.operators import copies, outliers
from farehouse.schemas import FILE_MONTH
from farehouse.sources.datasets import read_trips
from farehouse.sources.table import Table

_RAW_TIMES = ["lpep_pickup_datetime", "lpep_dropoff_datetime"]


def add_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all trips and add a content hash that is stable across loads."""
    return standardize_and_hash_trips(read_trips(spark, data_dir))


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips that pass all eleven validation rules."""
    return rules.valid_trips(read_trips(spark, data_dir))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected trips to separate tables; return rejected trips with reasons."""
    accepted = Table.scratch(spark, rules.ACCEPTED_TRIPS)
    rejected = Table.scratch(spark, rules.QUARANTINED_TRIPS)
    rules.quarantine(read_trips(spark, data_dir), accepted, rejected)
    return rejected.read()


def derive_trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance (km), duration (minutes), speed and extra charge alongside the raw values."""
    raw = read_trips(spark, data_dir)
    trips = with_measures(
        standardize_trips(raw, [*_RAW_TIMES, "trip_distance AS miles"])
    )
    return trips.selectExpr(
        *_RAW_TIMES,
        "miles",
        "fare_amount",
        "total_amount",
        "trip_distance AS distance_km",
        "trip_duration",
        "average_speed",
        "extra_charge",
    )


def local_time_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip timestamps in UTC and durations that account for local DST transitions."""
    return with_utc_times(read_trips(spark, data_dir).select(*_RAW_TIMES).dropna())


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one full raw row per content hash, from its earliest month, with a ``copies`` count."""
    trips = with_raw_trip_hash(read_trips(spark, data_dir))
    return copies.dedupe_by_key(trips, [HASH_COLUMN], FILE_MONTH, count_as="copies")


def quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and fences of distance, duration and speed per monthly file."""
    return spread.monthly_fences(read_trips(spark, data_dir))


def quartile_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate global quartiles and fences of distance, duration and speed at 1% rank error."""
    return spread.approximate_fences(read_trips(spark, data_dir))


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips whose fare is within the interquartile range (IQR) fences."""
    return outliers.iqr_filter(read_trips(spark, data_dir), "fare_amount")


def iqr_filter_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fences and rows removed for each IQR filter: distance, duration and speed."""
    trips = prepare_valid_trips(read_trips(spark, data_dir))
    return outliers.summarize_chain_steps(
        trips, outliers.fit_fences(trips, OUTLIER_MEASURES)
    )


def iqr_filter_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the IQR filter chain until convergence and return the remaining trips.

    ``rounds`` is the number of passes that removed rows.
    """
    trips = prepare_valid_trips(read_trips(spark, data_dir))
    passes = outliers.fit_until_stable(trips, OUTLIER_MEASURES)
    inliers = trips.where(
        outliers.within_fences(fence for fences in passes for fence in fences)
    )
    return inliers.selectExpr(
        HASH_COLUMN, *FILE_MONTH, *OUTLIER_MEASURES, f"{len(passes)} AS rounds"
    )


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-route duration outliers, which batch-wide fences miss."""
    raw_column_names = {
        "pickup_zone_id": "pulocationid",
        "dropoff_zone_id": "dolocationid",
    }
    return spread.find_route_outliers(read_trips(spark, data_dir)).withColumnsRenamed(
        raw_column_names
    )
