"""Audits for fare reconciliation, reversals and revenue excluded by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, when

from farehouse.cleaning.lookups import ZONE
from farehouse.cleaning.refine import (
    OUTLIER_MEASURES,
    refine_and_deduplicate_trips,
    prepare_valid_trips,
)
from farehouse.cleaning.trips import RAW_RIDE_KEY
from farehouse.functions.numbers import to_cents, finite_sum, is_finite
from farehouse.operators.aggregate import summarize
from farehouse.operators.outliers import fit_fences, within_fences

CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)


def total_gaps(raw: DataFrame) -> DataFrame:
    """Count rows by vendor and gap, defined as the total minus the itemized charges in cents.

    Null charges are treated as 0. The gap is null if the total is null or any amount is corrupt.
    """
    signed_amounts = ", ".join(
        ["total_amount", *[f"-coalesce({charge}, 0D)" for charge in CHARGES]]
    )
    gap_expr = f"aggregate(array({signed_amounts}), 0L, (gap, amount) -> gap + {to_cents('amount')}) AS gap_cents"
    gaps = raw.selectExpr("vendorid", gap_expr)
    return summarize(gaps, gaps.columns, row_count="count(*)")


def fare_reversals(raw: DataFrame) -> DataFrame:
    """Match reversals (negative totals) to charges with the same timestamps, zones and amount.

    Validation drops a reversal but keeps its charge, so ``matched`` charges overstate revenue.
    Rows within a group are interchangeable, so they are counted rather than paired individually.
    """
    counts = summarize(
        raw.dropna(subset=RAW_RIDE_KEY).where(
            f"total_amount != 0 AND {is_finite('total_amount')}"
        ),
        [*RAW_RIDE_KEY, "abs(total_amount) AS amount"],
        reversals="count_if(total_amount < 0)",
        charges="count_if(total_amount > 0)",
    )
    return counts.where("reversals > 0").selectExpr(
        "*", "least(reversals, charges) AS matched"
    )


def cleaning_losses(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate valid trips and revenue by pickup borough and outlier filter outcome (``fate``).

    The fences are city-wide, so boroughs with long rides lose the most and are understated in
    revenue rankings. ``fate`` is ``kept`` or the name of the first measure outside its fences.
    Duplicate trips are counted once.
    """
    fences = fit_fences(prepare_valid_trips(raw), OUTLIER_MEASURES)
    outlier_reasons = [
        when(~within_fences([fence]).eqNullSafe(True), fence.column) for fence in fences
    ]
    trips = refine_and_deduplicate_trips(raw, fences=[]).withColumn(
        "fate", coalesce(*outlier_reasons, lit("kept"))
    )
    aggregations = {"trips": "count(*)", "total_revenue": finite_sum("total_amount")}
    by_zone = summarize(trips, ["pickup_zone_id AS zone_id", "fate"], **aggregations)
    enriched = by_zone.join(
        ZONE.first_listed(ZONE.standardize(zones)), "zone_id", "left"
    )
    by_borough = summarize(
        enriched, ["borough", "fate"], **{name: f"sum({name})" for name in aggregations}
    )
    share_expr = (
        "try_divide(total_revenue, sum(total_revenue) OVER (PARTITION BY borough))"
    )
    return by_borough.selectExpr("*", f"{share_expr} AS revenue_share")
