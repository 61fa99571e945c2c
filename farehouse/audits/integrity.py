"""Validate the lake's star schema constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.cleaning.trips import HASH_COLUMN
from farehouse.operators.aggregate import summarize
from farehouse.operators.constraints import count_key_violations
from farehouse.operators.frames import union_all
from farehouse.operators.sieve import (
    BloomFilter,
    find_differing_fingerprints,
    split_duplicate_candidates,
)
from farehouse.plans.lake import Lake
from farehouse.plans.star import ROLES, DimensionRole, Star


def verify_lake(lake: Lake) -> DataFrame:
    """Return the number of ``violations`` for each gold table, column and rule.

    Natural and surrogate keys must be ``not_null`` and ``unique``. Non-null foreign keys must
    exist in their dimension (``in_dimension``). Every fact trip must exist in silver
    (``in_silver``), and every silver trip must exist in the fact table (``complete``).
    """
    star = lake.star()
    duplicate_candidates, unique_ids = split_duplicate_candidates(
        star.fact.select("trip_id"), ["trip_id"]
    )
    candidates_by_key = {
        "trip_id": duplicate_candidates.union(unique_ids.where("trip_id IS NULL")),
        "trip_sk": star.fact,
    }
    checks = [
        ("fact_trips", key, count_key_violations(df, [key]))
        for key, df in candidates_by_key.items()
    ]
    checks += [
        ("fact_trips", role.key, _check_foreign_keys(star, role)) for role in ROLES
    ]
    checks += [("fact_trips", "trip_id", _reconcile_with_silver(lake))]
    for lookup, df in star.dimensions.items():
        for key in (lookup.key, lookup.surrogate):
            checks.append((f"dim_{lookup.table}", key, count_key_violations(df, [key])))
    return union_all(
        violation_counts.selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "rule",
            "violations",
            "violations = 0 AS passed",
        )
        for table, column, violation_counts in checks
    )


def _check_foreign_keys(star: Star, role: DimensionRole) -> DataFrame:
    key_counts = summarize(
        star.fact.where(f"{role.key} IS NOT NULL"), [role.key], trips="count(*)"
    )
    orphan_keys = star.label(key_counts, role, code=role.lookup.key).where(
        "code IS NULL"
    )
    return orphan_keys.selectExpr(
        "'in_dimension' AS rule", "zeroifnull(sum(trips)) AS violations"
    )


def _reconcile_with_silver(lake: Lake) -> DataFrame:
    silver = lake.table("silver", "trip").read().select(HASH_COLUMN)
    fact = lake.fact.read().selectExpr(f"trip_id AS {HASH_COLUMN}")
    combined = silver.selectExpr(HASH_COLUMN, "false AS is_fact").union(
        fact.selectExpr(HASH_COLUMN, "true")
    )
    combined = BloomFilter.of(
        find_differing_fingerprints(silver, fact, [HASH_COLUMN])
    ).catch(combined, [HASH_COLUMN])
    trips = summarize(
        combined,
        [HASH_COLUMN],
        only_fact="every(is_fact)",
        only_silver="NOT any(is_fact)",
    )
    counts = summarize(
        trips, [], in_silver="count_if(only_fact)", complete="count_if(only_silver)"
    )
    return counts.unpivot([], None, "rule", "violations")
