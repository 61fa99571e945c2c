"""Report entry points that read a data directory and clean its trips on the fly in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.cleaning.lookups import LOOKUPS, PAYMENT, ZONE, Lookup
from farehouse.cleaning.refine import refine_and_deduplicate_trips
from farehouse.operators.frames import rebalance
from farehouse.plans.star import Star
from farehouse.reports import business, estimates, operations
from farehouse.schemas import FILE_MONTH
from farehouse.sources.datasets import read_lookup, read_trips
from farehouse.sources.table import write_scratch_table


def trips_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by payment method."""
    return business.trips_by_payment(_build_star_schema(spark, data_dir, PAYMENT))


def fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fare revenue by payment method."""
    return business.fare_by_payment(_build_star_schema(spark, data_dir, PAYMENT))


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue for each borough, both as origin and as destination."""
    return business.revenue_by_borough(_build_star_schema(spark, data_dir, ZONE))


def avg_distance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trip distance by month."""
    return business.avg_distance_by_month(_build_star_schema(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of trips between boroughs."""
    return business.borough_flow_matrix(_build_star_schema(spark, data_dir, ZONE))


def payment_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share by month."""
    return business.payment_share_by_month(_build_star_schema(spark, data_dir, PAYMENT))


def borough_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's revenue trend over the year."""
    return business.borough_revenue_trend(_build_star_schema(spark, data_dir, ZONE))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes in each month."""
    return business.top_routes_by_month(_build_star_schema(spark, data_dir, ZONE))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cube of all dashboard totals and subtotals to a scratch table and return it."""
    return write_scratch_table(
        business.dashboard_cube(_build_star_schema(spark, data_dir, *LOOKUPS))
    )


def export_trip_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into a scratch table of labelled trips and return it."""
    details = business.trip_details(_build_star_schema(spark, data_dir, *LOOKUPS))
    return write_scratch_table(rebalance(details, FILE_MONTH), FILE_MONTH)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, speed and extra charges by weekday and hour."""
    return operations.weekday_hour_profile(
        refine_and_deduplicate_trips(read_trips(spark, data_dir))
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p90 trip duration and the median distance per route."""
    return operations.route_duration_percentiles(
        refine_and_deduplicate_trips(read_trips(spark, data_dir))
    )


def rolling_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day revenue per pickup zone."""
    return operations.rolling_zone_revenue(
        refine_and_deduplicate_trips(read_trips(spark, data_dir))
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips for each day."""
    return operations.peak_concurrent_trips(
        refine_and_deduplicate_trips(read_trips(spark, data_dir))
    )


def distinct_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct trip counts."""
    return estimates.estimate_distinct_trips(read_trips(spark, data_dir))


def fare_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare percentiles by zone and month."""
    return estimates.estimate_fare_percentiles(read_trips(spark, data_dir))


def frequent_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of all trips."""
    return estimates.find_frequent_routes(read_trips(spark, data_dir))


def _build_star_schema(spark: SparkSession, data_dir: str, *lookups: Lookup) -> Star:
    lookup_dfs = {lookup: read_lookup(spark, data_dir, lookup) for lookup in lookups}
    return Star.preview(read_trips(spark, data_dir), lookup_dfs)
