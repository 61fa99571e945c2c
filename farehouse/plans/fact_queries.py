"""Fact table maintenance jobs, each reading a data directory and writing to scratch tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.cleaning.lookups import ZONE
from farehouse.cleaning.refine import refine_and_deduplicate_trips, refine_batches
from farehouse.cleaning.trips import (
    HASH_COLUMN,
    deduplicate_trips,
    deduplicate_with_minimal_shuffle,
    standardize_and_hash_trips,
)
from farehouse.functions.months import in_months
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import rebalance, union_all
from farehouse.operators.merge import insert_missing, upsert
from farehouse.operators.months import list_months
from farehouse.operators.sieve import BloomFilter, find_differing_fingerprints
from farehouse.plans import gold, silver
from farehouse.plans.lake import FACT_TRIPS, Lake
from farehouse.plans.load import load_batch
from farehouse.plans.restate import restate_months
from farehouse.plans.star import (
    DROPOFF_ROLE,
    PICKUP_ROLE,
    ROLES,
    DimensionRole,
    with_natural_keys,
)
from farehouse.schemas import BIGINT, FILE_MONTH, INT, STRING, TIMESTAMP, columns
from farehouse.session import run_concurrently
from farehouse.sources.datasets import read_lookup, read_lookups, read_table, read_trips
from farehouse.sources.files import COMPRESSION
from farehouse.sources.lineage import add_file_lineage
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table, write_scratch_table

_TRIP_ID_KEY = ["trip_id"]
_SNAPSHOT_COLUMNS = [
    "year AS earlier_year",
    "month AS earlier_month",
    "trip_sk AS earlier_sk",
]

_TRIP_KEYS = replace(
    FACT_TRIPS,
    schema=columns(
        trip_sk=BIGINT,
        trip_id=STRING,
        first_load=INT,
        pickup_datetime=TIMESTAMP,
        year=INT,
        month=INT,
    ),
)


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all of silver into the fact table twice and return it with the dimension codes."""
    lake = Lake.scratch(spark)
    load_batch(
        lake,
        add_file_lineage(read_trips(spark, data_dir)),
        read_lookups(spark, data_dir),
    )
    gold.load_fact(lake, lake.table("silver", "trip").read())
    key_cols = ["trip_id", "trip_sk", *[role.key for role in ROLES]]
    code_cols = ["pickup_zone_id", "dropoff_zone_id", "trip_type_id", "payment_type_id"]
    fact_cols = [name for name in FACT_TRIPS.schema.names if name not in key_cols]
    return lake.star().with_codes().select(*key_cols, *code_cols, *fact_cols)


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reissued files into a fact table of all valid trips and report each row's outcome."""
    fact_table = Table.scratch(spark, FACT_TRIPS)
    raw_reissues_df = read_table(spark, data_dir, "trip_reissues")
    original_df = refine_and_deduplicate_trips(
        read_trips(spark, data_dir), fences=[], in_place=True
    )
    reissued_df = refine_and_deduplicate_trips(
        raw_reissues_df, fences=[], in_place=True
    )

    upsert(fact_table, with_natural_keys(original_df), in_place=True)
    snapshot_df = _snapshot(fact_table)
    upsert(fact_table, with_natural_keys(reissued_df), in_place=True)

    bloom_filter = BloomFilter.of(_changed_since(snapshot_df, fact_table))
    candidates_df, unchanged_df = bloom_filter.split(fact_table.read(), _TRIP_ID_KEY)
    changed_df = candidates_df.join(
        bloom_filter.catch(snapshot_df, _TRIP_ID_KEY), _TRIP_ID_KEY, "left"
    )
    # A reissued trip takes the month of its reissued file, so other months can skip the join.
    unchanged_df = unchanged_df.selectExpr("*", *_SNAPSHOT_COLUMNS)
    in_reissued_month = in_months(list_months(raw_reissues_df))
    reissued_ids_df = reissued_df.selectExpr(
        f"{HASH_COLUMN} AS trip_id", "true AS delivered"
    ).hint("merge")
    joined_df = changed_df.unionByName(unchanged_df.where(in_reissued_month)).join(
        reissued_ids_df, _TRIP_ID_KEY, "left"
    )
    other_months_df = unchanged_df.where(f"{in_reissued_month} IS NOT TRUE").selectExpr(
        "*", "false AS delivered"
    )
    comparison_df = joined_df.unionByName(other_months_df)
    outcome_expr = (
        "CASE WHEN earlier_sk IS NULL THEN 'inserted' WHEN delivered THEN 'updated'"
    )
    return comparison_df.selectExpr(
        "trip_id",
        *FILE_MONTH,
        "pickup_datetime",
        "trip_distance",
        "fare_amount",
        "total_amount",
        f"{outcome_expr} ELSE 'kept' END AS outcome",
        "earlier_year",
        "earlier_month",
        "trip_sk",
        "earlier_sk",
    )


def restate_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the reissued months and return every trip in the fact table before or after."""
    lake = Lake.scratch(spark)
    load_batch(
        lake,
        add_file_lineage(read_trips(spark, data_dir)),
        read_lookups(spark, data_dir),
    )
    snapshot_df = _snapshot(lake.fact)
    restate_months(lake, add_file_lineage(read_table(spark, data_dir, "trip_reissues")))

    silver_ids_df = (
        lake.table("silver", "trip").read().selectExpr(f"{HASH_COLUMN} AS trip_id")
    )
    count_mismatches_df = find_differing_fingerprints(
        silver_ids_df, lake.fact.read(), _TRIP_ID_KEY
    )
    bloom_filter = BloomFilter.of(
        _changed_since(snapshot_df, lake.fact), count_mismatches_df
    )
    candidates_df, unchanged_df = bloom_filter.split(
        lake.star().with_codes(), _TRIP_ID_KEY
    )
    silver_counts_df = summarize(
        bloom_filter.catch(silver_ids_df, _TRIP_ID_KEY), _TRIP_ID_KEY, copies="count(*)"
    )
    joined_df = candidates_df.join(silver_counts_df, _TRIP_ID_KEY, "left").join(
        bloom_filter.catch(snapshot_df, _TRIP_ID_KEY), _TRIP_ID_KEY, "full"
    )
    return joined_df.unionByName(
        unchanged_df.selectExpr("*", "1L AS copies", *_SNAPSHOT_COLUMNS)
    ).selectExpr(
        "trip_id",
        """CASE WHEN earlier_sk IS NULL THEN 'added'
                WHEN trip_sk IS NULL THEN 'removed'
                WHEN year = earlier_year AND month = earlier_month THEN 'kept'
                ELSE 'moved' END AS outcome""",
        *FILE_MONTH,
        "earlier_year",
        "earlier_month",
        "zeroifnull(copies) AS silver_copies",
        "pickup_zone_id",
        "dropoff_zone_id",
        "payment_type_id",
        "trip_type_id",
        "pickup_datetime",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "trip_sk",
        "earlier_sk",
    )


def backfill_month_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all months of the fact table at once, with the same result as monthly loads.

    Outlier fences are fitted per month, and each trip goes to the earliest month that retains it.
    """
    refined_df = refine_batches(read_trips(spark, data_dir), FILE_MONTH).selectExpr(
        f"{HASH_COLUMN} AS trip_id",
        *FILE_MONTH,
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "trip_duration",
        "average_speed",
        "extra_charge",
    )
    history_df = deduplicate_trips(refined_df, ["trip_id"]).select(refined_df.columns)
    return write_scratch_table(rebalance(history_df, FILE_MONTH), FILE_MONTH)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's initial and final key over three loads: history, latest month, reissues."""
    keys_table = Table.scratch(spark, _TRIP_KEYS)
    trips_df = read_trips(spark, data_dir)
    in_latest_month = in_months(list_months(trips_df)[-1:])
    reissued_df = read_table(spark, data_dir, "trip_reissues")
    loads = [
        trips_df.where(f"NOT {in_latest_month}"),
        trips_df.where(in_latest_month),
        reissued_df,
    ]

    inserted_dfs = []
    for load_number, raw_df in enumerate(loads, start=1):
        ids_df = standardize_and_hash_trips(raw_df).selectExpr(
            f"{HASH_COLUMN} AS trip_id", "pickup_datetime", *FILE_MONTH
        )
        deduplicated_df = deduplicate_with_minimal_shuffle(
            ids_df, _TRIP_ID_KEY
        ).selectExpr("*", f"{load_number} AS first_load")
        insert_missing(keys_table, deduplicated_df, outline=ids_df, in_place=True)
        # A DataFrame's file listing is fixed at creation, and appends don't modify those files.
        inserted_dfs.append(keys_table.read().where(f"first_load = {load_number}"))
    initial_df = union_all(inserted_dfs).selectExpr(
        "trip_id", "first_load", "trip_sk AS first_sk"
    )
    final_df = keys_table.read().selectExpr("*", "trip_sk AS first_sk")
    bloom_filter = BloomFilter.of(
        find_differing_fingerprints(initial_df, final_df, _TRIP_ID_KEY)
    )
    candidates_df, unchanged_df = bloom_filter.split(final_df, _TRIP_ID_KEY)
    joined_df = bloom_filter.catch(initial_df, _TRIP_ID_KEY).join(
        candidates_df.drop("first_load", "first_sk"), _TRIP_ID_KEY
    )
    return joined_df.unionByName(unchanged_df)


def backfill_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone keys left null by the oldest lookup edition and whether later ones fill them."""
    lake = Lake.scratch(spark)
    zones_df = read_lookup(spark, data_dir, ZONE)
    is_oldest_edition = (
        zones_df["edition"] == zones_df.selectExpr("min(edition)").first()[0]
    )
    refresh_zones = partial(gold.refresh_dimension, lake, ZONE)
    trips_table = lake.table("silver", "trip")
    load_silver = partial(
        silver.merge_trips, trips_table, add_file_lineage(read_trips(spark, data_dir))
    )
    run_concurrently(
        spark, [load_silver, partial(refresh_zones, zones_df.where(is_oldest_edition))]
    )
    gold.load_fact(lake, trips_table.read())

    missing_keys_df = materialize(
        gold.trips_with_missing_keys(lake, [PICKUP_ROLE, DROPOFF_ROLE])
    )
    refresh_zones(zones_df.where(~is_oldest_edition))
    gold.fill_missing_keys(lake, missing_keys_df, [PICKUP_ROLE, DROPOFF_ROLE])

    star = lake.star().with_broadcasts()

    def get_backfill_status(role_name: str, role: DimensionRole) -> DataFrame:
        null_keys_df = missing_keys_df.where(f"{role.key} IS NULL").select(
            "trip_id", role.code
        )
        current_df = star.label(
            null_keys_df.join(star.fact, "trip_id"), role, borough="borough"
        )
        return current_df.selectExpr(
            "trip_id",
            f"'{role_name}' AS zone_role",
            f"{role.code} AS zone_id",
            f"{role.key} IS NOT NULL AS repaired",
            "borough",
        )

    return union_all(
        [
            get_backfill_status("pickup", PICKUP_ROLE),
            get_backfill_status("dropoff", DROPOFF_ROLE),
        ]
    )


def _snapshot(fact_table: Table) -> DataFrame:
    """Materialize each trip's month and surrogate key, since a merge replaces the table's files."""
    return materialize(
        fact_table.read().selectExpr("trip_id", *_SNAPSHOT_COLUMNS), COMPRESSION
    )


def _changed_since(snapshot_df: DataFrame, fact_table: Table) -> DataFrame:
    """Return fingerprints of trips added, removed or given a new month or key since the snapshot."""
    return find_differing_fingerprints(
        snapshot_df,
        fact_table.read().selectExpr("trip_id", *_SNAPSHOT_COLUMNS),
        _TRIP_ID_KEY,
    )
