"""Tests that each Spark query with a plain SQL equivalent matches its result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pytest

from farehouse.plain_sql import load_statements
from farehouse.queries import QUERIES
from tests.comparing import to_arrow, assert_same_rows, connect

WHOLE = load_statements()
PARTIAL = load_statements(partial=True)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return a function that looks up a query's result by name.

    Small queries spend most of their time waiting, so four run concurrently.
    """

    def run_query(name):
        return to_arrow(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in [*WHOLE, *PARTIAL]}
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def duck(data_dir):
    with connect(data_dir) as connection:
        yield connection


@pytest.mark.parametrize("name", WHOLE)
def test_full_result_matches_reference_sql(results, duck, name):
    assert_same_rows(results(name), duck.sql(WHOLE[name]).to_arrow_table())


@pytest.mark.parametrize(
    ("name", "key", "earlier_key"),
    [
        ("upsert_dim_payment", "payment_type_sk", "first_sk"),
        ("upsert_dim_type", "trip_type_sk", "first_sk"),
        ("upsert_dim_zone", "zone_sk", "first_sk"),
        ("assign_surrogate_keys", "trip_sk", "first_sk"),
        ("upsert_fact", "trip_sk", "earlier_sk"),
        ("load_fact", "trip_sk", None),
    ],
)
def test_surrogate_keys_are_non_null_unique_and_stable(results, name, key, earlier_key):
    table = results(name)
    assert pc.count_distinct(table[key]).as_py() == table.num_rows
    if earlier_key:
        assert pc.coalesce(table[earlier_key], table[key]).equals(table[key])


def test_restatement_preserves_surrogate_keys_without_reuse(results):
    trips = results("restate_reissued_months")
    assigned_keys = pc.coalesce(trips["trip_sk"], trips["earlier_sk"])
    assert pc.count_distinct(assigned_keys).as_py() == trips.num_rows
    assert pc.coalesce(trips["earlier_sk"], trips["trip_sk"]).equals(assigned_keys)


def test_deduplication_returns_whole_source_rows(results, duck):
    duck.register("chosen", results("dedupe_by_key"))
    unmatched_rows_sql = """SELECT * EXCLUDE (deterministic_hash_key, copies) FROM chosen
               EXCEPT SELECT * FROM trip_records"""
    assert duck.sql(unmatched_rows_sql).fetchall() == []


def test_dimension_keys_are_non_null_and_unique(results):
    keys_pdf = results("refresh_dimensions").select(["dimension", "sk"]).to_pandas()
    assert keys_pdf.sk.notna().all() and not keys_pdf.duplicated().any()
