"""Entry points that run each audit on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.audits import codes, deliveries, integrity, keys, money, repeats
from farehouse.cleaning.lookups import ZONE
from farehouse.plans.lake import Lake
from farehouse.sources.datasets import read_lookup, read_lookups, read_table, read_trips
from farehouse.sources.lineage import add_file_lineage


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and uniqueness violations for each source table's key."""
    load_control = read_table(spark, data_dir, "load_control")
    trips = read_trips(spark, data_dir)
    return keys.delivery_key_violations(
        load_control, trips, read_lookups(spark, data_dir)
    )


def load_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month from bronze to the fact table to show where rows are dropped."""
    return deliveries.load_funnel(read_trips(spark, data_dir))


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column in each monthly file."""
    return deliveries.column_profiles(read_trips(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between pickup month and file month, which is the partition key."""
    return deliveries.late_arrivals(read_trips(spark, data_dir))


def daily_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with zero or unusually few trips, which may indicate incomplete files."""
    return deliveries.volume_gaps(read_trips(spark, data_dir))


def monthly_distance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the trip distance distribution between consecutive monthly files."""
    return deliveries.distance_drift(read_trips(spark, data_dir))


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within a file or across files and vendors."""
    return repeats.duplicate_trips(read_trips(spark, data_dir))


def diff_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that were added, were withdrawn or changed row count in the reissued files."""
    reissued = read_table(spark, data_dir, "trip_reissues")
    return repeats.reissue_differences(read_trips(spark, data_dir), reissued)


def reconcile_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each vendor's totals against the fare plus the itemized charges."""
    return money.total_gaps(read_trips(spark, data_dir))


def match_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversal records to the charges they cancel."""
    return money.fare_reversals(read_trips(spark, data_dir))


def orphan_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip codes missing from the lookups, which would get null keys in the fact table."""
    return codes.find_orphan_codes(
        read_trips(spark, data_dir), read_lookups(spark, data_dir)
    )


def stale_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone attributes left stale by insert-only loads and count the affected trips."""
    zones = read_lookup(spark, data_dir, ZONE)
    return codes.find_stale_zone_labels(read_trips(spark, data_dir), zones)


def cleaning_losses_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each borough's revenue by the outlier filter, if any, that excludes it."""
    zones = read_lookup(spark, data_dir, ZONE)
    return money.cleaning_losses(read_trips(spark, data_dir), zones)


def corrected_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides corrected by a reissued file, which an insert-only load would double-count."""
    reissued = read_table(spark, data_dir, "trip_reissues")
    return repeats.corrected_rides(read_trips(spark, data_dir), reissued)
