"""Streaming aggregations.

The aggregation functions also accept a batch DataFrame and produce the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.cleaning.rules import REJECTION_REASONS, valid_trips
from farehouse.functions.numbers import to_cents, finite_sum
from farehouse.functions.times import hour_start
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.merge import upsert
from farehouse.schemas import (
    BIGINT,
    DOUBLE,
    FILE_MONTH,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from farehouse.session import setting
from farehouse.sources.changes import SIGN
from farehouse.sources.streams import process_new_rows
from farehouse.sources.table import Table, TableSpec

BOROUGH_REVENUE = TableSpec(
    columns(year=INT, month=INT, borough=STRING, trips=BIGINT, total_revenue=DOUBLE),
    key=(*FILE_MONTH, "borough"),
)
HOURLY_DEMAND = TableSpec(
    columns(
        pulocationid=INT,
        hour_start=TIMESTAMP_NTZ,
        pickups=BIGINT,
        late_pickups=BIGINT,
        pickup_period=INT,
    ),
    partition_by=("pickup_period",),
    key=("pulocationid", "hour_start"),
)
RULE_VIOLATIONS = TableSpec(
    columns(year=INT, month=INT, vendorid=INT, rule=STRING, row_count=BIGINT),
    key=(*FILE_MONTH, "vendorid", "rule"),
)
CHANGE_TOTALS = TableSpec(
    columns(year=INT, month=INT, payment_type=BIGINT, trips=BIGINT, fare_cents=BIGINT),
    key=(*FILE_MONTH, "payment_type"),
)


def upsert_totals(totals: DataFrame, table: Table, checkpoint_dir: str) -> None:
    """Upsert the totals updated by new input.

    Spark's state store counts each input row exactly once and emits full totals rather than
    deltas, so writing a batch is idempotent. The number of state stores is set by
    ``spark.sql.shuffle.partitions`` on the first run and is then fixed by the checkpoint.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        # Spark disables adaptive execution for stateful streams, but the merge is a batch job.
        with setting(batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"):
            upsert(table, batch_df)

    process_new_rows(totals, checkpoint_dir, merge_batch)


def borough_revenue(raw_trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Sum valid trips and revenue by month and pickup borough, keeping duplicates and outliers."""
    boroughs = broadcast_if_small(
        dim_zone.selectExpr("zone_id AS pulocationid", "borough")
    )
    return summarize(
        valid_trips(raw_trips).join(boroughs, "pulocationid", "left"),
        [*FILE_MONTH, "borough"],
        trips="count(*)",
        total_revenue=finite_sum("total_amount"),
    )


def hourly_demand(raw_trips: DataFrame) -> DataFrame:
    """Count total and late pickups per zone and hour. Late ones arrive in a later month's file."""
    pickup = "lpep_pickup_datetime"
    is_late = (
        f"year > year({pickup}) OR year = year({pickup}) AND month > month({pickup})"
    )
    hourly_df = summarize(
        raw_trips.where(f"pulocationid IS NOT NULL AND {pickup} IS NOT NULL"),
        ["pulocationid", f"{hour_start(pickup)} AS hour_start"],
        pickups="count(*)",
        late_pickups=f"count_if({is_late})",
    )
    return hourly_df.selectExpr(
        "*", "year(hour_start) * 100 + month(hour_start) AS pickup_period"
    )


def rule_violations(raw_trips: DataFrame) -> DataFrame:
    """Count rows per month, vendor and violated rule. Passing rows are counted under ``valid``."""
    reasons_df = raw_trips.selectExpr(
        *FILE_MONTH, "vendorid", f"{REJECTION_REASONS} AS reasons"
    )
    rule_expr = "explode(split(if(reasons = '', 'valid', reasons), ',')) AS rule"
    rules_df = reasons_df.selectExpr(*FILE_MONTH, "vendorid", rule_expr)
    return summarize(rules_df, rules_df.columns, row_count="count(*)")


def change_totals(change_feed: DataFrame) -> DataFrame:
    """Sum trips and fares per month and payment type, applying a change feed's updates and deletes.

    Fares are summed in integer cents so that retractions are exact. A total may be temporarily
    zero or negative if a delete arrives before its insert.
    """
    fare_cents = f"coalesce({to_cents('fare_amount')}, 0)"
    return summarize(
        change_feed.selectExpr("*", f"{SIGN} AS sign").where("sign IS NOT NULL"),
        [*FILE_MONTH, "payment_type"],
        trips="sum(sign)",
        fare_cents=f"sum(sign * {fare_cents})",
    )
