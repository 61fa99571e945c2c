"""Tests that change feed merges produce the same result when retried after a partial write."""

import pytest

from farehouse.plans import silver
from farehouse.plans.lake import VERSIONED_SILVER
from farehouse.schemas import TRIP_CHANGE
from farehouse.sources.table import Table
from tests.comparing import rows
from tests.made_up import make_df, make_nth_trip, version

FIRST_VERSION = version(1, "insert", [make_nth_trip(0)])
SECOND_VERSION = version(
    2,
    "insert",
    [make_nth_trip(1), *[make_nth_trip(1, month=2)] * 3, make_nth_trip(0, month=2)],
)
THIRD_VERSION = version(
    3,
    "insert",
    [make_nth_trip(1, month=2), make_nth_trip(2), *[make_nth_trip(2, month=2)] * 2],
)


def merge_latest(table, _, feed):
    silver.merge_latest_version(table, feed)


@pytest.mark.parametrize(
    ("run", "changes", "expected"),
    [
        (merge_latest, SECOND_VERSION, [(2, 1, 1), (2, 2, 3)]),
        (silver.catch_up, SECOND_VERSION, [(2, 1, 1), (2, 2, 3)]),
        (
            silver.catch_up,
            SECOND_VERSION + THIRD_VERSION,
            [(2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)],
        ),
    ],
    ids=["latest version", "one version behind", "two versions behind"],
)
def test_retry_completes_partial_write_with_duplicate_rows(
    spark, monkeypatch, run, changes, expected
):
    tables = Table.scratch(spark, VERSIONED_SILVER), Table.scratch(
        spark, silver.FINISHED_VERSIONS
    )
    run(*tables, make_df(spark, FIRST_VERSION, TRIP_CHANGE))
    feed = make_df(spark, FIRST_VERSION + changes, TRIP_CHANGE)
    original_append = Table.append

    def append_partially_then_fail(table, df):
        original_append(table, df.where("month = 2").dropDuplicates(["commit_version"]))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", append_partially_then_fail)
        run(*tables, feed)
    run(*tables, feed)
    counts_df = tables[0].read().groupBy("commit_version", "month").count()
    assert rows(counts_df) == [(1, 1, 1), *expected]
