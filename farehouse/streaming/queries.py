"""Streaming queries that process all available input in a data directory and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.cleaning.lookups import ZONE
from farehouse.plans.lake import Lake
from farehouse.plans.star import Star
from farehouse.sources.datasets import read_lookup, read_lookups, stream_table
from farehouse.sources.scratch import scratch_folder
from farehouse.sources.table import Table, TableSpec
from farehouse.streaming import totals, trips


def stream_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, hash, deduplicate and store trips as their files arrive."""
    table = Table.scratch(spark, trips.NEW_TRIPS)
    trip_stream = stream_table(spark, data_dir, "trip_records")
    trips.store_new_trips(trip_stream, table, scratch_folder(spark))
    return table.read()


def stream_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running trip counts and revenue per month and pickup borough."""
    zones = ZONE.first_listed(ZONE.standardize(read_lookup(spark, data_dir, ZONE)))
    trip_stream = stream_table(spark, data_dir, "trip_records")
    return _run_stream_to_table(
        totals.borough_revenue(trip_stream, zones), totals.BOROUGH_REVENUE
    )


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running pickup counts per zone and event-time hour, including late-arriving trips."""
    trip_stream = stream_table(spark, data_dir, "trip_records")
    return _run_stream_to_table(
        totals.hourly_demand(trip_stream), totals.HOURLY_DEMAND
    ).drop("pickup_period")


def stream_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running violation counts per month, vendor and validation rule."""
    trip_stream = stream_table(spark, data_dir, "trip_records")
    return _run_stream_to_table(
        totals.rule_violations(trip_stream), totals.RULE_VIOLATIONS
    )


def stream_change_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip counts and fares per payment type, applying updates and deletes."""
    change_feed = stream_table(spark, data_dir, "trip_changes")
    return _run_stream_to_table(
        totals.change_totals(change_feed), totals.CHANGE_TOTALS
    ).where("trips > 0")


def _run_stream_to_table(stream: DataFrame, spec: TableSpec) -> DataFrame:
    table = Table.scratch(stream.sparkSession, spec)
    totals.upsert_totals(stream, table, scratch_folder(table.spark))
    return table.read()
