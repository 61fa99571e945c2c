"""Tests for key-based row prefiltering and in-place surrogate key assignment."""

import pytest

from farehouse.operators.keys import assign_keys_in_place, assign_surrogate_keys
from farehouse.operators.sieve import (
    FINGERPRINT_RANGE,
    BloomFilter,
    find_differing_groups,
    find_differing_fingerprints,
    split_match_candidates,
    split_duplicate_candidates,
)
from tests.comparing import rows


def values(spark, values_sql, column_names="id"):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t({column_names})")


def test_candidate_splits_handle_null_keys_and_mismatched_types(spark):
    ids_df = values(spark, "(1), (1), (2), (3), (NULL), (NULL)")
    duplicate_rows, unique_rows = map(rows, split_duplicate_candidates(ids_df, ["id"]))
    assert (duplicate_rows, unique_rows) == (
        [(None,), (None,), (1,), (1,)],
        [(2,), (3,)],
    )
    matched_rows, unmatched_rows = map(
        rows,
        split_match_candidates(ids_df, values(spark, "(2L), (NULL), (9L)"), ["id"]),
    )
    assert (matched_rows, unmatched_rows) == (
        [(None,), (None,), (2,)],
        [(1,), (1,), (3,)],
    )


def test_fingerprints_detect_differences_in_values_nulls_and_row_counts(spark):
    left_df = values(
        spark, "(1, 5, 5), (2, 5, NULL), (3, 5, 5), (3, 5, 5), (4, 5, 5)", "id, a, b"
    )
    right_df = values(
        spark, "(1, 5, 5), (2, NULL, 5), (3, 5, 5), (4, 5, 6), (5, 5, 5)", "id, a, b"
    )
    for left_only, expected in ((True, [2, 3, 4]), (False, [2, 3, 4, 5])):
        bloom_filter = BloomFilter.of(
            find_differing_fingerprints(left_df, right_df, ["id"], left_only)
        )
        assert rows(bloom_filter.catch(right_df, ["id"]), "id") == [
            (n,) for n in expected
        ]


def test_find_differing_groups_compares_rows_ignoring_order(spark):
    common_rows = ["(1, 5, 5)", "(1, 6, NULL)", "(1, 6, NULL)"]
    left_rows = [
        *common_rows,
        "(2, 5, NULL), (3, 5, 5), (3, 5, 5), (4, 1, 2), (4, 3, 4), (NULL, 1, 1)",
    ]
    right_rows = [
        "(2, NULL, 5), (3, 6, 6), (3, 6, 6), (4, 1, 4), (4, 3, 2), (5, 5, 5)",
        *common_rows[::-1],
    ]
    input_dfs = (
        values(spark, ", ".join(side), "part, a, b") for side in (left_rows, right_rows)
    )
    assert rows(find_differing_groups(*input_dfs, ["part"])) == [
        (None,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_keys_assigned_in_place_are_unique_despite_fingerprint_collisions(spark):
    ids_df = spark.range(1_000_000)
    keyed_df = assign_keys_in_place(ids_df, ["id"], "sk", after=500)
    check_exprs = [
        "count(DISTINCT sk)",
        "min(sk) > 500",
        f"max(sk) > 500 + {FINGERPRINT_RANGE}",
    ]
    assert keyed_df.selectExpr(*check_exprs).first() == (1_000_000, True, True)
    assert keyed_df.exceptAll(
        assign_surrogate_keys(ids_df, ["id"], "sk", 500, FINGERPRINT_RANGE)
    ).isEmpty()
    with pytest.raises(Exception, match="A key is repeated"):
        assign_keys_in_place(values(spark, "(1), (1), (2)"), ["id"], "sk").collect()


def test_precomputed_candidates_produce_same_keys_despite_fingerprint_collisions(spark):
    ids_df = spark.range(1_000_000)
    candidates_df, _ = split_duplicate_candidates(ids_df, ["id"])
    keyed_df = assign_keys_in_place(ids_df, ["id"], "sk", suspects=candidates_df)
    assert keyed_df.selectExpr(
        "count(*)", f"max(sk) > {FINGERPRINT_RANGE}"
    ).first() == (1_000_000, True)
    assert keyed_df.exceptAll(
        assign_surrogate_keys(ids_df, ["id"], "sk", 0, FINGERPRINT_RANGE)
    ).isEmpty()
