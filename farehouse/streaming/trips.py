"""Streaming jobs that write trip-level records.

Trips are deduplicated against the target table, so the checkpoint holds no state that would
grow with the trip history.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from farehouse.cleaning.lookups import Lookup
from farehouse.cleaning.measures import with_measures
from farehouse.cleaning.rules import valid_trips
from farehouse.cleaning.trips import (
    CONTENT_COLUMNS,
    HASH_COLUMN,
    KEYED_TRIP,
    deduplicate_trips,
    standardize_trips,
    with_trip_hash,
)
from farehouse.operators.copies import dedupe_by_key
from farehouse.operators.merge import insert_missing, upsert
from farehouse.plans.gold import build_fact
from farehouse.plans.lake import FACT_TRIPS, SILVER_TRIPS
from farehouse.schemas import BIGINT, FILE_MONTH
from farehouse.sources.streams import process_new_rows
from farehouse.sources.table import Table

NEW_TRIPS = replace(SILVER_TRIPS, schema=KEYED_TRIP)
VERSIONED_FACT = FACT_TRIPS.with_columns(commit_version=BIGINT)


def store_new_trips(raw_trips: DataFrame, table: Table, checkpoint_dir: str) -> None:
    """Insert each valid trip once, no matter how late its duplicates arrive. Outliers are kept."""

    def merge_batch(batch_df: DataFrame) -> None:
        keyed_df = with_trip_hash(batch_df)
        insert_missing(table, deduplicate_trips(keyed_df), outline=keyed_df)

    process_new_rows(
        standardize_trips(valid_trips(raw_trips)), checkpoint_dir, merge_batch
    )


def upsert_fact_from_changes(
    change_feed: DataFrame,
    dimensions: Mapping[Lookup, DataFrame],
    fact: Table,
    checkpoint_dir: str,
) -> None:
    """Upsert bronze inserts and updates into a ``VERSIONED_FACT`` table. Deletes are ignored.

    The latest commit version of each trip is kept, with ties broken by earliest month. A change
    that arrives after a newer one is ignored.
    """
    update_condition = """if(new.commit_version = old.commit_version,
                       (new.year, new.month) < (old.year, old.month),
                       new.commit_version > old.commit_version)"""

    def merge_batch(batch_df: DataFrame) -> None:
        latest_df = dedupe_by_key(
            batch_df, CONTENT_COLUMNS, ["-commit_version", *FILE_MONTH]
        )
        updates_df = build_fact(with_measures(with_trip_hash(latest_df)), dimensions)
        keyed_df = with_trip_hash(batch_df).withColumnRenamed(HASH_COLUMN, "trip_id")
        upsert(fact, updates_df, update_if=update_condition, outline=keyed_df)

    valid_df = valid_trips(
        change_feed.where("change_type IN ('insert', 'update_postimage')")
    )
    process_new_rows(
        standardize_trips(valid_df, keep=["commit_version"]),
        checkpoint_dir,
        merge_batch,
    )
