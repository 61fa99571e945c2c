"""Audits for orphan trip codes and stale lookup labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from farehouse.cleaning.lookups import PAYMENT, TRIP_TYPE, ZONE, Lookup
from farehouse.functions.months import PERIOD
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import union_all

CODE_COLUMNS = {
    "pulocationid": ZONE,
    "dolocationid": ZONE,
    "payment_type": PAYMENT,
    "trip_type": TRIP_TYPE,
}


def find_orphan_codes(raw: DataFrame, lookups: Mapping[Lookup, DataFrame]) -> DataFrame:
    """Return codes missing from every lookup edition, with row counts and first and last months."""
    stack_args = ", ".join(f"'{column}', bigint({column})" for column in CODE_COLUMNS)
    codes = raw.selectExpr(
        f"stack({len(CODE_COLUMNS)}, {stack_args}) AS (column_name, code)", "*"
    )
    code_usage = summarize(
        codes.where("code IS NOT NULL"),
        ["column_name", "code"],
        row_count="count(*)",
        first_period=f"min({PERIOD})",
        last_period=f"max({PERIOD})",
    )
    lookup_codes = union_all(
        lookup.standardize(lookups[lookup]).selectExpr(
            f"'{column}' AS column_name", f"bigint({lookup.key}) AS code"
        )
        for column, lookup in CODE_COLUMNS.items()
    )
    return code_usage.join(lookup_codes, ["column_name", "code"], "left_anti")


def find_stale_zone_labels(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return zone attributes whose first value, which silver retains, differs from the latest.

    ``affected_rows`` counts the trips that start or end in the zone.
    """
    attributes = ["borough", "zone", "service_zone"]
    unsplit_lookup = replace(
        ZONE, labels={name: f"trim({name})" for name in attributes}
    )
    standardized = unsplit_lookup.standardize(zones)
    stored = unsplit_lookup.first_listed(standardized).unpivot(
        "zone_id", attributes, "attribute", "stored_value"
    )
    latest = unsplit_lookup.last_listed(standardized).unpivot(
        "zone_id", attributes, "attribute", "latest_value"
    )
    comparison = stored.join(latest, ["zone_id", "attribute"])

    trip_zones = raw.selectExpr(
        "stack(2, pulocationid, nullif(dolocationid, pulocationid)) AS zone_id"
    )
    return (
        comparison.where("stored_value IS DISTINCT FROM latest_value")
        .join(
            summarize(trip_zones, ["zone_id"], affected_rows="count(*)"),
            "zone_id",
            "left",
        )
        .fillna(0, "affected_rows")
    )
