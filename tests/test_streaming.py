"""Tests that streaming output is independent of input order, batching, restarts and replays."""

import random
from functools import partial

import pytest
from farehouse.plain_sql import load_statements
from farehouse.queries import discover_queries
from farehouse.session import run_concurrently, clone_session
from farehouse.sources import files
from farehouse.sources.datasets import MAX_BYTES_SETTING, TABLES, read_table
from farehouse.sources.scratch import scratch_folder
from farehouse.sources.streams import stream_parquet
from farehouse.sources.table import Table
from farehouse.streaming import queries, totals, trips
from tests.comparing import to_arrow, assert_same_rows, connect, data_files
from tests.made_up import make_edge_case_tables, make_trip, write_parquet


def stream_in_batches(spark, source_dir, table_name):
    """Write a table's rows in random order as three batches, yielding a new stream after each."""
    records = make_edge_case_tables()[table_name]
    random.Random(7).shuffle(records)
    for batch_index in range(3):
        write_parquet(
            source_dir / f"{batch_index}.parquet",
            records[batch_index::3],
            TABLES[table_name],
        )
        yield stream_parquet(spark, str(source_dir), TABLES[table_name])


def assert_matches_expected(df, query_name, data_dir):
    with connect(data_dir) as connection:
        expected = connection.sql(
            (load_statements() | load_statements(partial=True))[query_name]
        ).to_arrow_table()
    assert_same_rows(to_arrow(df.select(expected.schema.names)), expected)


def test_each_trip_is_written_exactly_once(spark, tmp_path, awkward_dir):
    table = Table.scratch(spark, trips.NEW_TRIPS)
    checkpoint = scratch_folder(spark)
    for stream_df in stream_in_batches(spark, tmp_path, "trip_records"):
        trips.store_new_trips(stream_df, table, checkpoint)
    assert_matches_expected(table.read(), "stream_new_trips", awkward_dir)

    files_before = data_files(table)
    trips.store_new_trips(stream_df, table, scratch_folder(spark))
    assert data_files(table) == files_before


@pytest.mark.parametrize("layout", [(), ("year", "month")], ids=["flat", "partitioned"])
def test_streaming_queries_read_directories_in_multiple_micro_batches(
    spark, tmp_path, awkward_dir, layout
):
    for name in TABLES:
        partition_columns = layout if name in ("trip_records", "trip_changes") else ()
        repartitioned_df = read_table(spark, awkward_dir, name).repartition(
            1 if partition_columns else 8
        )
        repartitioned_df.write.parquet(
            f"{tmp_path}/{name}.parquet", partitionBy=list(partition_columns)
        )
    session = clone_session(spark, {MAX_BYTES_SETTING: "45000"})
    streaming_queries = discover_queries(queries)
    jobs = [
        partial(query, session, str(tmp_path)) for query in streaming_queries.values()
    ]
    results = run_concurrently(session, jobs)
    for name, result_df in zip(streaming_queries, results):
        assert_matches_expected(result_df, name, awkward_dir)


def test_batch_size_and_state_store_partitions_respect_user_config(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "5"})
    for name in ("a", "b"):
        write_parquet(tmp_path / f"{name}.parquet", [make_trip()])
    stream_df = stream_parquet(
        session, str(tmp_path), TABLES["trip_records"], max_bytes=1
    )
    table = Table.scratch(session, totals.RULE_VIOLATIONS)
    checkpoint = scratch_folder(spark)
    totals.upsert_totals(totals.rule_violations(stream_df), table, checkpoint)
    assert len(files.glob_paths(spark, f"{checkpoint}/commits/[0-9]")) == 2
    assert len(files.glob_paths(spark, f"{checkpoint}/state/0/[0-9]")) == 5
