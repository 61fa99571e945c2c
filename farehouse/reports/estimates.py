"""Lightweight profiling of raw trips, for sizing and validating source data before loading."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.cleaning.refine import DEFAULT_RELATIVE_ERROR
from farehouse.cleaning.trips import RAW_CONTENT_COLUMNS
from farehouse.functions.numbers import is_finite
from farehouse.operators.aggregate import summarize
from farehouse.operators.quantiles import sketch_quantiles
from farehouse.schemas import FILE_MONTH

# 2**15 registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def estimate_distinct_trips(raw_df: DataFrame) -> DataFrame:
    """Return monthly row counts with approximate monthly and cumulative distinct trip counts.

    A single pass builds one HyperLogLog sketch per month. Cumulative counts use the running union
    of these sketches.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        f"{column} IS NULL, {column}" for column in RAW_CONTENT_COLUMNS
    )
    sketch_expr = f"hll_sketch_agg(trip, {_SKETCH_BITS})"
    hashed_df = raw_df.selectExpr(*FILE_MONTH, f"xxhash64({hash_inputs}) AS trip")
    return summarize(
        hashed_df, FILE_MONTH, row_count="count(*)", sketch=sketch_expr
    ).selectExpr(
        *FILE_MONTH,
        "row_count",
        "least(hll_sketch_estimate(sketch), row_count) AS month_trips",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY year, month)) AS trips_so_far",
    )


def estimate_fare_percentiles(
    raw_df: DataFrame, relative_error: float = DEFAULT_RELATIVE_ERROR
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of positive fares by pickup zone and month."""
    percentiles = (50, 90, 99)
    group_by = ["pulocationid", *FILE_MONTH]
    sketch_expr = sketch_quantiles(
        "fare_amount", [Fraction(p, 100) for p in percentiles], relative_error
    )
    is_valid = (
        f"pulocationid IS NOT NULL AND fare_amount > 0 AND {is_finite('fare_amount')}"
    )
    aggregated_df = summarize(
        raw_df.where(is_valid), group_by, n="count(*)", fares=sketch_expr
    )
    return aggregated_df.selectExpr(
        *group_by, "n", *[f"fares[{i}] AS p{p}" for i, p in enumerate(percentiles)]
    )


def count_routes(raw_df: DataFrame) -> DataFrame:
    """Count rows per route where both zone IDs are non-null, including invalid trips."""
    route_columns = ["pulocationid", "dolocationid"]
    return summarize(
        raw_df.dropna(subset=route_columns), route_columns, trips="count(*)"
    )


def find_frequent_routes(
    raw_df: DataFrame, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Counts are exact: partial aggregation before the shuffle makes them no more expensive than
    a sketch.
    """
    routes_df = count_routes(raw_df)
    routes_df = routes_df.withColumn(
        "all_trips", routes_df.agg(F.sum("trips")).scalar()
    )
    return routes_df.where(
        f"trips * {min_share.denominator} >= all_trips * {min_share.numerator}"
    )
