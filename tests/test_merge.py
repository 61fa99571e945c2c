"""Tests for table merges, using dictionary updates as the reference implementation."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.cleaning.trips import KEYED_TRIP, standardize_and_hash_trips
from farehouse.operators.copies import (
    COPIES_PER_CHUNK,
    count_duplicates,
    dedupe_by_key,
    repeat_rows,
)
from farehouse.operators.keys import assign_surrogate_keys
from farehouse.operators.merge import (
    insert_missing,
    insert_new,
    match_candidates,
    replace_rows,
    upsert,
)
from farehouse.plans.lake import SILVER_TRIPS
from farehouse.schemas import BIGINT, DOUBLE, INT, STRING, columns
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table, TableSpec
from tests.comparing import data_files, get_executed_plan, rows
from tests.made_up import make_df, make_trip

ITEM_SCHEMA = columns(id=INT, label=STRING, part=INT)
NATURAL_KEY_SPEC = TableSpec(ITEM_SCHEMA, partition_by=("part",), key=("id",))
SURROGATE_KEY_SPEC = replace(NATURAL_KEY_SPEC.with_columns(sk=BIGINT), surrogate="sk")


def items(spark, *values):
    return make_df(
        spark, [dict(zip(ITEM_SCHEMA.names, value)) for value in values], ITEM_SCHEMA
    )


def test_insert_only_merge_preserves_existing_rows_and_inserts_all_rows_for_new_keys(
    spark,
):
    table = Table.scratch(spark, NATURAL_KEY_SPEC)
    insert_new(table, items(spark, (1, "first", 1)))
    files_before = data_files(table)
    source_df = items(spark, (1, "changed", 2), (2, "a", 2), (2, "a", 2), (2, "b", 3))
    for _ in range(2):
        insert_new(table, source_df)
        assert rows(table.read()) == [
            (1, "first", 1),
            (2, "a", 2),
            (2, "a", 2),
            (2, "b", 3),
        ]
    assert files_before <= data_files(table)


def test_insert_only_merge_never_matches_null_keys(spark):
    table = Table.scratch(spark, NATURAL_KEY_SPEC)
    for _ in range(2):
        insert_new(table, items(spark, (None, "x", 1)))
    assert table.read().count() == 2


def test_multi_batch_merge_matches_sequential_merges(spark):
    source_df = items(
        spark, (1, "a", 2), (1, "b", 1), (1, "c", 1), (2, "d", 2), *[(None, "e", 2)] * 2
    )
    combined = Table.scratch(spark, NATURAL_KEY_SPEC)
    sequential = Table.scratch(spark, NATURAL_KEY_SPEC)
    insert_new(combined, source_df, batch="part")
    for part in (1, 2):
        insert_new(sequential, source_df.where(f"part = {part}"))
    assert rows(combined.read()) == rows(sequential.read())


SOURCE_BATCHES = st.dictionaries(
    st.none() | st.integers(0, 4),
    st.tuples(st.sampled_from([None, "a", "b"]), st.integers(-1, 1)),
    min_size=2,
)


@pytest.mark.parametrize("partition_by", [(), ("part",)])
@settings(max_examples=3)
@given(deliveries=st.lists(SOURCE_BATCHES, min_size=3, max_size=3))
def test_upserts_match_dictionary_updates(spark, partition_by, deliveries):
    table = Table.scratch(spark, replace(SURROGATE_KEY_SPEC, partition_by=partition_by))
    expected, surrogate_keys = {}, {}
    for batch in deliveries:
        upsert(table, items(spark, *[(key, *values) for key, values in batch.items()]))
        expected |= batch
        actual = table.read().collect()
        assert {row.id: (row.label, row.part) for row in actual} == expected
        assert len(actual) == len({row.sk for row in actual} - {None}) == len(expected)
        assert all(
            surrogate_keys.setdefault(row.id, row.sk) == row.sk for row in actual
        )


def test_partition_change_preserves_surrogate_key_and_rewrites_only_affected_partitions(
    spark,
):
    table = Table.scratch(spark, SURROGATE_KEY_SPEC)
    upsert(table, items(spark, (1, "alone", 1), (2, "stays", 2), (3, "same", 3)))
    keys_before = rows(table.read(), "id", "sk")
    files_before = data_files(table)

    upsert(table, items(spark, (1, None, 2), (3, "same", 3)))

    assert rows(table.read(), *ITEM_SCHEMA.names) == [
        (1, None, 2),
        (2, "stays", 2),
        (3, "same", 3),
    ]
    assert rows(table.read(), "id", "sk") == keys_before
    assert files_before & data_files(table) == {
        path for path in files_before if "/part=3/" in path
    }


def test_upsert_skips_unchanged_rows_and_inserts_without_rewriting_files(spark):
    table = Table.scratch(spark, SURROGATE_KEY_SPEC)
    upsert(table, items(spark, (1, "a", 1)))
    files_before = data_files(table)
    upsert(table, items(spark, (1, "a", 1)))
    assert data_files(table) == files_before
    upsert(table, items(spark, (1, "a", 1), (2, "b", 1)))
    assert data_files(table) > files_before


def test_conditional_upsert_and_insert_missing_can_skip_updates(spark):
    table = Table.scratch(spark, SURROGATE_KEY_SPEC)
    upsert(table, items(spark, (1, "m", 1), (2, "m", 1)))
    upsert(
        table,
        items(spark, (1, "a", 1), (2, "z", 1), (3, "a", 1)),
        "new.label > old.label",
    )
    insert_missing(table, items(spark, (1, "q", 1), (4, "q", 1)))
    assert rows(table.read(), "id", "label") == [(1, "m"), (2, "z"), (3, "a"), (4, "q")]


@pytest.mark.parametrize("key", [1, 2], ids=["stored", "new"])
def test_upsert_rejects_duplicate_source_keys(spark, key):
    table = Table.scratch(spark, SURROGATE_KEY_SPEC)
    upsert(table, items(spark, (1, "a", 1)))
    with pytest.raises(Exception, match="A key is repeated"):
        upsert(table, items(spark, (key, "b", 1), (key, "c", 2)))
    assert rows(table.read(), *ITEM_SCHEMA.names) == [(1, "a", 1)]


def test_upsert_moves_rows_across_multiple_partitions(spark):
    table = Table.scratch(spark, SURROGATE_KEY_SPEC)
    for offset in (0, 5):
        source_rows = [(n, "a", n + offset) for n in range(15)]
        upsert(table, items(spark, *source_rows, (99, "stays", 3)))
    assert rows(table.read(), *ITEM_SCHEMA.names) == [*source_rows, (99, "stays", 3)]


def test_merge_matches_keys_across_partitions_and_with_null_timestamps(spark):
    table = Table.scratch(spark, replace(SILVER_TRIPS, schema=KEYED_TRIP))
    history = [make_trip(datetime(year, 6, 1)) for year in range(1960, 2020)]
    history.append(make_trip(lpep_pickup_datetime=None))
    table.append(standardize_and_hash_trips(make_df(spark, history)))

    source_df = standardize_and_hash_trips(
        make_df(spark, [history[0], history[30], history[-1]])
    )
    with match_candidates(table, source_df) as candidates_df:
        assert rows(candidates_df) == rows(source_df)

    cross_partition_duplicates = [{**row, "month": 9} for row in history[::2]]
    insert_new(
        table, standardize_and_hash_trips(make_df(spark, cross_partition_duplicates))
    )
    assert table.read().count() == len(history)


def test_match_candidates_for_late_arriving_rows_exclude_unrelated_history(spark):
    def make_on_time_trip(day):
        pickup = datetime(2021, 1, 1) + timedelta(days=day)
        return make_trip(pickup, year=pickup.year, month=pickup.month)

    table = Table.scratch(spark, replace(SILVER_TRIPS, schema=KEYED_TRIP))
    daily_trips = [make_on_time_trip(day) for day in range(1126)]
    history = daily_trips[:-31]
    january_trips = daily_trips[-31:]
    batch = [
        *january_trips,
        *({**row, "year": 2024, "month": 1} for row in history[::7]),
    ]
    table.append(
        standardize_and_hash_trips(
            make_df(spark, [*history, {**batch[3], "year": 2022}])
        )
    )

    with match_candidates(
        table, standardize_and_hash_trips(make_df(spark, batch))
    ) as candidates_df:
        assert candidates_df.count() == len(history[::7]) + 1
        plan = get_executed_plan(candidates_df)
        assert "Exchange" not in plan[: plan.index("BroadcastExchange")]
    insert_new(table, standardize_and_hash_trips(make_df(spark, batch)))
    assert table.read().count() == 1126


def test_update_does_not_shuffle_unchanged_rows(spark, monkeypatch):
    table = Table.scratch(spark, SURROGATE_KEY_SPEC)
    plans = []
    upsert(table, items(spark, (1, "a", 1), (2, "b", 1)))
    monkeypatch.setattr(
        Table, "rewrite", lambda _, df, __: plans.append(get_executed_plan(df))
    )
    upsert(table, items(spark, (1, "changed", 1)))
    assert "Exchange" not in plans[0][: plans[0].index("FileScan")]


def test_surrogate_key_is_not_reused_after_delete(spark):
    table = Table.scratch(spark, SURROGATE_KEY_SPEC)
    upsert(table, items(spark, (1, "a", 1)))
    original_df = materialize(table.read())
    replace_rows(table, original_df, original_df.limit(0))
    assert rows(table.read()) == []
    upsert(table, items(spark, (1, "a", 1)))
    assert rows(table.read(), "sk") > rows(original_df, "sk")


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    ids_df = spark.range(200_000)
    keyed_df = assign_surrogate_keys(ids_df, ["id"], "sk", after=500)
    repartitioned_df = assign_surrogate_keys(
        ids_df.repartition(7), ["id"], "sk", after=500
    )
    assert keyed_df.selectExpr("count(DISTINCT sk)", "min(sk) > 500").first() == (
        200_000,
        True,
    )
    assert keyed_df.exceptAll(repartitioned_df).isEmpty()


def test_deduplication_does_not_mix_values_across_rows(spark):
    df = items(spark, (1, "z", 1), (1, "a", 2), (None, "x", 5), (None, None, 4))
    deduped_df = dedupe_by_key(df, ["id"], ["part"], count_as="copies")
    assert rows(deduped_df) == [(None, None, 4, 2), (1, "z", 1, 2)]


def test_count_duplicates_and_repeat_rows_round_trip(spark):
    records = [{"x": x} for x in (-0.0, -0.0, float("nan"), None, None, 1.5)]
    df = make_df(spark, records, columns(x=DOUBLE))
    assert rows(repeat_rows(count_duplicates(df, "n"), "n"), "string(x)") == rows(
        df, "string(x)"
    )


def test_repeat_rows_distributes_skewed_rows_across_tasks(spark):
    repeat_counts = [
        (1, 0),
        (2, -3),
        (3, COPIES_PER_CHUNK),
        (4, 40 * COPIES_PER_CHUNK + 1),
    ]
    df = make_df(
        spark, [{"id": i, "n": n} for i, n in repeat_counts], columns(id=INT, n=BIGINT)
    )
    repeated_df = repeat_rows(df, "n", ["id"]).selectExpr(
        "id", "spark_partition_id() AS task"
    )
    counts_per_task = repeated_df.groupBy("id", "task").count().toPandas()
    assert counts_per_task.groupby("id")["count"].sum().to_dict() == dict(
        repeat_counts[2:]
    )
    assert counts_per_task["count"].max() < 20 * COPIES_PER_CHUNK
