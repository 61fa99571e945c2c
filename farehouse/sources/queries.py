"""Entry points for partitioned writes and change feed reads on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.cleaning.trips import RAW_CONTENT_COLUMNS
from farehouse.schemas import FILE_MONTH, LOADED_TRIP, RAW_TRIP
from farehouse.sources import changes
from farehouse.sources.datasets import read_table, read_trips
from farehouse.sources.table import Table, TableSpec


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips partitioned by month, then overwrite only the partitions that were reissued."""
    table = Table.scratch(spark, TableSpec(RAW_TRIP, FILE_MONTH))
    table.append(read_trips(spark, data_dir))
    table.replace_partitions(read_table(spark, data_dir, "trip_reissues"))
    return table.read()


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change counts for each version of the bronze trip table, flagging the latest."""
    return changes.version_history(read_table(spark, data_dir, "trip_changes"))


def read_inserted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted in the latest bronze version."""
    return changes.read_inserted_changes(read_table(spark, data_dir, "trip_changes"))


def read_projected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns of every row changed in the latest bronze version."""
    feed = read_table(spark, data_dir, "trip_changes")
    return changes.read_projected_changes(feed, [*RAW_CONTENT_COLUMNS, *FILE_MONTH])


def rebuild_table_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze trip table from its change feed alone, excluding the latest version."""
    feed = changes.exclude_latest_version(read_table(spark, data_dir, "trip_changes"))
    table = Table.scratch(spark, TableSpec(LOADED_TRIP, FILE_MONTH))
    changes.rebuild_table(feed, table)
    return table.read()
