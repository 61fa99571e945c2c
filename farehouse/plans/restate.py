"""Overwrite monthly silver partitions from reissued files and reconcile the fact table.

The scheduled load is insert-only, so trips deleted or corrected at the source leave stale rows.
A restatement applies the reissued files in full. It compares the stored and expected states, so it
is idempotent: a rerun writes nothing, and a failed run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from farehouse.cleaning.refine import REFINED_TRIP, refine_trips
from farehouse.cleaning.trips import HASH_COLUMN, deduplicate_trips
from farehouse.functions.months import Month, in_months
from farehouse.operators.aggregate import summarize
from farehouse.operators.copies import count_duplicates
from farehouse.operators.merge import insert_missing, match_candidates, replace_rows
from farehouse.operators.months import list_months
from farehouse.operators.sieve import BloomFilter, find_differing_fingerprints
from farehouse.plans.gold import build_fact
from farehouse.plans.lake import Lake
from farehouse.schemas import FILE_MONTH
from farehouse.sources.files import COMPRESSION
from farehouse.sources.lineage import add_modified_timestamp
from farehouse.sources.scratch import materialized
from farehouse.sources.table import Table


def get_latest_load(lake: Lake, months: Iterable[Month]) -> DataFrame:
    """Return each month's bronze rows from the latest load that included that month."""
    bronze_df = lake.table("bronze", "trip").read().where(in_months(months))
    latest_loads = summarize(
        bronze_df, FILE_MONTH, last="unix_micros(max(created_on))"
    ).collect()
    predicates = [
        f"{in_months([(y, m)])} AND created_on = timestamp_micros({ts})"
        for y, m, ts in latest_loads
    ]
    return bronze_df.where(" OR ".join(predicates) or "false")


def restate_months(lake: Lake, reissued_df: DataFrame) -> None:
    """Refine reissued bronze rows as one batch and replace the monthly partitions they cover.

    Afterwards, the fact table holds each silver trip in its earliest month. Trips that remain or
    move between partitions keep their surrogate keys. Keys of deleted trips are never reused.
    """
    months = list_months(reissued_df)
    silver = lake.table("silver", "trip")
    silver.recover()
    lake.fact.recover()
    with materialized(
        refine_trips(reissued_df, ["created_on"]), COMPRESSION
    ) as refined_df:
        if changed_months := _find_changed_months(silver, refined_df, months):
            silver.rewrite(
                add_modified_timestamp(refined_df.where(in_months(changed_months))),
                changed_months,
            )
    _reconcile_fact(lake, months)


def _find_changed_months(
    silver: Table, refined_df: DataFrame, months: list[Month]
) -> list[Month]:
    existing_df, refined_df = _prune_unchanged_trips(
        silver.read().where(in_months(months)), refined_df
    )
    retractions_df = existing_df.selectExpr(HASH_COLUMN, *FILE_MONTH, "-1L AS sign")
    signed_df = retractions_df.union(
        refined_df.selectExpr(HASH_COLUMN, *FILE_MONTH, "1L")
    )
    return list_months(
        count_duplicates(signed_df, "surplus", weight="sign").where("surplus != 0")
    )


def _prune_unchanged_trips(
    left_df: DataFrame, right_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop most trips whose per-month counts match on both sides; false positives may remain."""
    bloom_filter = BloomFilter.of(
        find_differing_fingerprints(
            left_df.select(HASH_COLUMN, *FILE_MONTH), right_df, [HASH_COLUMN]
        )
    )
    return bloom_filter.catch(left_df, [HASH_COLUMN]), bloom_filter.catch(
        right_df, [HASH_COLUMN]
    )


def _reconcile_fact(lake: Lake, months: list[Month]) -> None:
    """Reconcile the fact table with silver.

    Only trips that either table stores in the given months can be out of sync.
    """
    silver = lake.table("silver", "trip")
    fact = lake.fact
    pruning_columns = ["pickup_datetime", *FILE_MONTH]
    silver_keys_df = (
        silver.read().where(in_months(months)).select(HASH_COLUMN, *pruning_columns)
    )
    affected_df = silver_keys_df.union(
        fact.read().where(in_months(months)).select("trip_id", *pruning_columns)
    )
    with (
        match_candidates(silver, affected_df) as silver_df,
        match_candidates(
            fact, affected_df.withColumnRenamed(HASH_COLUMN, "trip_id")
        ) as fact_df,
    ):
        silver_df, fact_df = _prune_unchanged_trips(
            silver_df, fact_df.selectExpr("*", f"trip_id AS {HASH_COLUMN}")
        )
        expected_df = deduplicate_trips(silver_df.to(REFINED_TRIP)).selectExpr(
            HASH_COLUMN, "struct(*) AS new"
        )
        existing_df = fact_df.drop(HASH_COLUMN).selectExpr(
            f"trip_id AS {HASH_COLUMN}", "struct(*) AS old"
        )
        joined_df = expected_df.join(existing_df, HASH_COLUMN, "full")
        diff_df = joined_df.where(
            "NOT (new.year <=> old.year AND new.month <=> old.month)"
        )
        with materialized(diff_df, COMPRESSION) as changes_df:
            stale_df = changes_df.where("old IS NOT NULL")
            moved_df = stale_df.where("new IS NOT NULL").selectExpr(
                "old.* EXCEPT (year, month)", "new.year", "new.month"
            )
            replace_rows(fact, stale_df.select("old.*"), moved_df)
            inserts_df = changes_df.where("old IS NULL").select("new.*")
            insert_missing(fact, build_fact(inserts_df, lake.read_dimensions()))
