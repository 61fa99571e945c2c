"""Lookup and dimension jobs that load from a data directory, one edition at a time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.cleaning.lookups import LOOKUPS, PAYMENT, TRIP_TYPE, ZONE, Lookup
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import union_all
from farehouse.plans import gold, silver
from farehouse.plans.lake import Lake
from farehouse.schemas import BIGINT, INT, STRING, columns
from farehouse.session import run_concurrently
from farehouse.sources.datasets import read_lookup
from farehouse.sources.scratch import materialize

_COMBINED_DIMENSION_SCHEMA = columns(
    dimension=STRING,
    id=INT,
    label=STRING,
    zone2=STRING,
    borough=STRING,
    service_zone=STRING,
    sk=BIGINT,
)


def refine_payment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver payment lookup, including the first edition of each code."""
    return _build_silver_lookup(spark, data_dir, PAYMENT)


def refine_trip_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver trip type lookup, including the first edition of each code."""
    return _build_silver_lookup(spark, data_dir, TRIP_TYPE)


def refine_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver zone lookup, including split names and the first edition of each code."""
    return _build_silver_lookup(spark, data_dir, ZONE)


def upsert_dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each edition into the payment dimension, overwriting labels (SCD Type 1)."""
    return _upsert_dimension(spark, data_dir, PAYMENT)


def upsert_dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each edition into the trip type dimension, overwriting labels (SCD Type 1)."""
    return _upsert_dimension(spark, data_dir, TRIP_TYPE)


def upsert_dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each edition into the zone dimension, overwriting attributes (SCD Type 1)."""
    return _upsert_dimension(spark, data_dir, ZONE)


def refresh_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three dimensions through silver, inserting new codes and ignoring label changes."""
    lake = Lake.scratch(spark)
    label_columns = {PAYMENT: "payment_type", ZONE: "zone1", TRIP_TYPE: "trip_type"}

    def load_dimension(lookup: Lookup) -> DataFrame:
        gold.refresh_dimension(lake, lookup, read_lookup(spark, data_dir, lookup))
        column_mapping = {
            lookup.key: "id",
            label_columns[lookup]: "label",
            lookup.surrogate: "sk",
        }
        df = lake.dimension(lookup).read().withColumnsRenamed(column_mapping)
        return df.selectExpr(f"'{lookup.table}' AS dimension", "*").to(
            _COMBINED_DIMENSION_SCHEMA
        )

    return union_all(
        run_concurrently(spark, [partial(load_dimension, lookup) for lookup in LOOKUPS])
    )


def _build_silver_lookup(
    spark: SparkSession, data_dir: str, lookup: Lookup
) -> DataFrame:
    table = Lake.scratch(spark).table("silver", lookup.table)
    for _, edition_df in silver.iter_batches(
        read_lookup(spark, data_dir, lookup), "edition"
    ):
        silver.merge_lookup(table, lookup, edition_df)
    return table.read().select(lookup.key, *lookup.labels, "edition")


def _upsert_dimension(spark: SparkSession, data_dir: str, lookup: Lookup) -> DataFrame:
    """Upsert all editions and include each code's original surrogate key as ``first_sk``."""
    dimension = Lake.scratch(spark).dimension(lookup)
    snapshots = []
    for edition, edition_df in silver.iter_batches(
        read_lookup(spark, data_dir, lookup), "edition"
    ):
        gold.upsert_dimension(dimension, lookup, lookup.standardize(edition_df))
        keys_df = dimension.read().selectExpr(
            lookup.key, lookup.surrogate, f"{edition} AS edition"
        )
        snapshots.append(materialize(keys_df))
    if not snapshots:
        return dimension.read().selectExpr("*", f"{lookup.surrogate} AS first_sk")
    first_sk_expr = f"min_by({lookup.surrogate}, edition)"
    first_keys_df = summarize(
        union_all(snapshots), [lookup.key], first_sk=first_sk_expr
    )
    surrogate_key, *attributes = dimension.spec.schema.names
    return (
        dimension.read()
        .join(first_keys_df, lookup.key)
        .select(*attributes, surrogate_key, "first_sk")
    )
