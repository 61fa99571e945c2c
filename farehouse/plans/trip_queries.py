"""Bronze and silver trip jobs that load from a data directory into temporary tables.

Each job returns its output, so source files can be tested without modifying a real lake.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farehouse.cleaning.refine import (
    REFINED_TRIP,
    DEFAULT_RELATIVE_ERROR,
    prepare_valid_trips,
)
from farehouse.cleaning.trips import KEYED_TRIP, standardize_and_hash_trips
from farehouse.operators.merge import insert_new
from farehouse.operators.outliers import within_fences
from farehouse.plans import silver
from farehouse.plans.lake import SILVER_TRIPS, VERSIONED_SILVER, Lake
from farehouse.schemas import BOOLEAN, columns
from farehouse.sources.changes import exclude_latest_version
from farehouse.sources.datasets import read_table, read_trips
from farehouse.sources.lineage import add_file_lineage
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twelve tables after registering them, loading bronze trips and re-registering."""
    with Lake.trial(spark) as lake:
        lake.declare()
        lake.table("bronze", "trip").append(
            add_file_lineage(read_trips(spark, data_dir))
        )
        lake.declare()
        return materialize(lake.inventory().drop("total_revenue"))


def refine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trips into silver as one batch, using exact quartiles for deterministic fences."""
    table = Table.scratch(spark, SILVER_TRIPS)
    silver.merge_trips(table, add_file_lineage(read_trips(spark, data_dir)))
    return table.read().to(REFINED_TRIP)


def refine_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver using quartiles with 1% rank error, and flag which valid trips were retained."""
    bronze_df = add_file_lineage(read_trips(spark, data_dir))
    fences = silver.merge_trips(
        Table.scratch(spark, SILVER_TRIPS), bronze_df, DEFAULT_RELATIVE_ERROR
    )
    diagnostic_columns = {"kept": within_fences(fences).eqNullSafe(True)}
    for measure, fence in zip(("distance", "duration", "speed"), fences):
        diagnostic_columns[f"{measure}_q1"] = lit(fence.q1).cast("double")
        diagnostic_columns[f"{measure}_q3"] = lit(fence.q3).cast("double")
    return (
        prepare_valid_trips(bronze_df).to(REFINED_TRIP).withColumns(diagnostic_columns)
    )


def refine_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the latest bronze version adds to silver after loading all earlier ones."""
    feed_df = read_table(spark, data_dir, "trip_changes")
    table = Table.scratch(spark, VERSIONED_SILVER)
    silver.merge_trips(table, silver.get_inserted_rows(exclude_latest_version(feed_df)))
    last_write_micros = (
        table.read().selectExpr("coalesce(unix_micros(max(modified_on)), 0)").first()[0]
    )
    silver.merge_latest_version(table, feed_df)
    inserted_df = table.read().where(
        f"modified_on > timestamp_micros({last_write_micros})"
    )
    return inserted_df.drop("commit_version")


def catch_up_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after three runs: the first bronze version, the backlog, and a no-op rerun."""
    feed_df = read_table(spark, data_dir, "trip_changes")
    table = Table.scratch(spark, VERSIONED_SILVER)
    checkpoint_table = Table.scratch(spark, silver.FINISHED_VERSIONS)
    is_first_version = (
        col("commit_version") == feed_df.agg(F.min("commit_version")).scalar()
    )
    for available_df in (feed_df.where(is_first_version), feed_df, feed_df):
        silver.catch_up(table, checkpoint_table, available_df)
    return table.read().drop("created_on", "modified_on")


def insert_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips after an insert-only merge of the reissued files, flagging new rows."""
    schema = columns(KEYED_TRIP, inserted=BOOLEAN)
    table = Table.scratch(spark, replace(SILVER_TRIPS, schema=schema))
    reissued_df = read_table(spark, data_dir, "trip_reissues")
    insert_new(
        table,
        standardize_and_hash_trips(read_trips(spark, data_dir), ["false AS inserted"]),
    )
    insert_new(table, standardize_and_hash_trips(reissued_df, ["true AS inserted"]))
    return table.read()
