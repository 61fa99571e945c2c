"""Data volume tests: loads and merges should shuffle only duplicate or changed trips."""

import pyarrow.parquet as pq
import pytest

from farehouse import session
from farehouse.operators import merge
from farehouse.plans import fact_queries, silver
from farehouse.plans.lake import Lake
from farehouse.schemas import STRING, TIMESTAMP, columns
from farehouse.sources import files
from farehouse.sources.datasets import read_trips
from farehouse.sources.table import Table, TableSpec, write_scratch_table
from tests import made_up
from tests.comparing import rows, count_shuffled_string_rows

TRIP_COUNT = 600
SMALL_TRIP_COUNT = 30


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Synthetic trips: a full month, and a small one whose reissue removes a trip and adds one."""
    january = [made_up.make_nth_trip(n) for n in range(TRIP_COUNT - 3)]
    retained, removed, added = (
        made_up.make_nth_trip(TRIP_COUNT + n, month=2) for n in range(3)
    )
    february = [
        retained,
        made_up.make_nth_trip(0, month=2),
        made_up.make_nth_trip(1, month=2, pulocationid=3),
    ]
    zones = [
        {"locationid": str(n), "edition": max(n - 1, 1), "line_no": n}
        for n in (1, 2, 3)
    ]
    tables = {
        "trip_records": [*january, *february, removed],
        "trip_reissues": [*february, added],
        "zone_lookup": zones,
    }
    return made_up.write_data_dir(tmp_path_factory.mktemp("volume"), tables)


@pytest.fixture
def shuffled(monkeypatch):
    """Record the shuffled row count for each append to a table of keyed trips."""
    counts, original_append = [], Table.append

    def count_and_append(table, df):
        if table.spec.time_column:
            counts.append(count_shuffled_string_rows(df))
        original_append(table, df)

    monkeypatch.setattr(Table, "append", count_and_append)
    return counts


@pytest.fixture(scope="module")
def strict(spark):
    """A session with automatic broadcast joins disabled."""
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return strict_session


def test_key_backfill_above_broadcast_limit_shuffles_few_rows(
    strict, folder, shuffled, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_BYTES", 0)
    backfill_df = fact_queries.backfill_missing_keys(strict, folder)
    assert rows(backfill_df, "zone_id", "repaired") == [(3, True)]
    assert 0 < max(shuffled) < SMALL_TRIP_COUNT


def count_by_outcome(diff_df):
    return dict(rows(diff_df.groupBy("outcome").count()))


def test_month_restatement_shuffles_few_rows(strict, folder):
    diff_df = fact_queries.restate_reissued_months(strict, folder)
    assert count_by_outcome(diff_df) == {
        "added": 1,
        "removed": 1,
        "kept": TRIP_COUNT - 1,
    }
    assert rows(diff_df.groupBy("silver_copies").count()) == [
        (0, 1),
        (1, TRIP_COUNT - 1),
        (2, 1),
    ]
    assert count_shuffled_string_rows(diff_df) < SMALL_TRIP_COUNT


def test_reissue_upsert_shuffles_few_rows(strict, folder, shuffled):
    diff_df = fact_queries.upsert_fact(strict, folder)
    assert count_by_outcome(diff_df) == {
        "inserted": 1,
        "updated": 3,
        "kept": TRIP_COUNT - 3,
    }
    assert max(count_shuffled_string_rows(diff_df), *shuffled) < SMALL_TRIP_COUNT


def read_bronze_trips(spark, folder):
    return read_trips(spark, folder).selectExpr(
        "*", "timestamp_seconds(month) AS created_on"
    )


@pytest.fixture
def lake(strict, folder):
    """A lake with the trips loaded into silver and an empty gold layer."""
    populated_lake = Lake.scratch(strict)
    silver.merge_trips(
        populated_lake.table("silver", "trip"), read_bronze_trips(strict, folder)
    )
    return populated_lake


def test_resuming_nearly_complete_batch_compares_few_rows(lake, folder, monkeypatch):
    full_table = lake.table("silver", "trip")
    compared_counts = []
    original_subtract = silver.subtract_copies
    partial_table = Table.scratch(lake.spark, full_table.spec)
    partial_table.append(full_table.read().where("pickup_zone_id != 3"))

    def count_and_subtract(expected_df, existing_df, by):
        compared_counts.append(expected_df.count() + existing_df.count())
        return original_subtract(expected_df, existing_df, by)

    monkeypatch.setattr(silver, "subtract_copies", count_and_subtract)
    silver.resume_trip_merges(
        partial_table, read_bronze_trips(lake.spark, folder), "unix_micros(created_on)"
    )
    assert rows(partial_table.read().drop("modified_on")) == rows(
        full_table.read().drop("modified_on")
    )
    assert sum(compared_counts) < SMALL_TRIP_COUNT


def test_merging_late_arriving_month_into_silver_shuffles_few_rows(
    strict, folder, shuffled
):
    table = Lake.scratch(strict).table("silver", "trip")
    for month in (2, 1):
        silver.merge_trips(
            table, read_bronze_trips(strict, folder).where(f"month = {month}")
        )
    assert rows(table.read().groupBy("month").count()) == [(1, TRIP_COUNT - 4), (2, 4)]
    assert max(shuffled) < SMALL_TRIP_COUNT


def write_to_landing(lake, trips_df):
    trips_df.write.parquet(lake.landing.trips, "append", ["year", "month"])


def test_sha256_hashes_compress_to_near_32_bytes(spark):
    hashes_df = write_scratch_table(
        spark.range(0, 10_000, 1, 1).selectExpr("sha2(string(id), 256) AS trip_id")
    )
    assert sum(files.size(spark, path) for path in hashes_df.inputFiles()) < 40 * 10_000


def test_sorted_timestamps_compress_well_and_range_scan_returns_all_matches(spark):
    schema = columns(trip_id=STRING, at=TIMESTAMP)
    table = Table.scratch(spark, TableSpec(schema, time_column="at"))
    ids_df = spark.range(0, 60_000, 1, 1)
    timestamp_expr = "timestamp_seconds(1700000000 + 3 * id + pmod(hash(id), 3)) AS at"
    trips_df = ids_df.selectExpr("sha2(string(id), 256) AS trip_id", timestamp_expr)
    table.append(trips_df)
    (path,) = table.read().inputFiles()
    assert (
        pq.read_metadata(path).row_group(0).column(1).total_compressed_size
        < 1.2 * 60_000
    )
    range_filter = (
        "at BETWEEN timestamp_seconds(1700070000) AND timestamp_seconds(1700130000)"
    )
    assert rows(table.read().where(range_filter)) == rows(trips_df.where(range_filter))


def test_assigning_surrogate_keys_across_three_loads_shuffles_few_rows(
    strict, folder, shuffled
):
    keys_df = fact_queries.assign_surrogate_keys(strict, folder)
    assert rows(keys_df.groupBy("first_load").count()) == [
        (1, TRIP_COUNT - 3),
        (2, 3),
        (3, 1),
    ]
    assert max(count_shuffled_string_rows(keys_df), *shuffled) < SMALL_TRIP_COUNT


@pytest.fixture
def one_core(spark, monkeypatch):
    """A session that defaults to one scan task, with MAX_SPLIT_BYTES lowered to fit one file."""
    monkeypatch.setattr(session, "MAX_SPLIT_BYTES", 2**20)
    return session.clone_session(spark, {"spark.sql.files.minPartitionNum": "1"})


def test_table_write_limits_input_split_size(one_core):
    four_file_df = write_scratch_table(one_core.range(0, 4, 1, 4))
    assert len(write_scratch_table(four_file_df).inputFiles()) == 4
    assert rows(four_file_df, "spark_partition_id()") == [(0,)] * 4
