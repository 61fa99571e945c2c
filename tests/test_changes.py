"""Tests for incremental change feed processing."""

from farehouse.plans import silver
from farehouse.plans.lake import VERSIONED_SILVER
from farehouse.schemas import TRIP_CHANGE
from farehouse.sources import changes
from farehouse.sources.table import Table
from tests.comparing import data_files, rows
from tests.made_up import make_df, make_nth_trip, version


def test_does_not_fall_back_to_older_version_when_latest_has_no_inserts(spark):
    change_rows = version(1, "insert", [make_nth_trip(0)]) + version(
        5, "delete", [make_nth_trip(0)]
    )
    feed_df = make_df(spark, change_rows, TRIP_CHANGE)
    assert changes.read_inserted_changes(feed_df).isEmpty()
    assert changes.read_inserted_changes(feed_df, after=0).count() == 1
    assert rows(changes.read_projected_changes(feed_df, ["commit_version"])) == [(5,)]


def test_replaying_latest_version_adds_no_rows(spark):
    table = Table.scratch(spark, VERSIONED_SILVER)
    feed_df = make_df(spark, version(1, "insert", [make_nth_trip(0)] * 2), TRIP_CHANGE)
    for _ in range(2):
        silver.merge_latest_version(table, feed_df)
    assert rows(table.read(), "modified_on > created_on") == [(True,)] * 2


def test_catch_up_advances_checkpoint_past_empty_versions_and_ignores_older_ones(spark):
    table = Table.scratch(spark, VERSIONED_SILVER)
    checkpoint_table = Table.scratch(spark, silver.FINISHED_VERSIONS)
    change_rows = version(1, "insert", [make_nth_trip(0)]) + version(
        3, "insert", [make_nth_trip(1, seconds=0)]
    )
    change_rows += version(4, "delete", [make_nth_trip(0)])
    silver.catch_up(table, checkpoint_table, make_df(spark, change_rows, TRIP_CHANGE))
    assert rows(checkpoint_table.read(), "commit_version") == [(4,)]
    files_before = data_files(table)

    change_rows += version(2, "insert", [make_nth_trip(2)])
    silver.catch_up(table, checkpoint_table, make_df(spark, change_rows, TRIP_CHANGE))
    assert data_files(table) == files_before

    change_rows += version(
        6, "insert", [make_nth_trip(0, month=2), make_nth_trip(3, month=3)]
    )
    silver.catch_up(table, checkpoint_table, make_df(spark, change_rows, TRIP_CHANGE))
    assert rows(table.read(), "month") == [(1,), (3,)]
    assert rows(checkpoint_table.read(), "commit_version") == [(4,), (6,)]
