"""Surrogate key generation without a global counter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.functions.text import quoted
from farehouse.operators.frames import rebalance
from farehouse.operators.sieve import (
    FINGERPRINT_RANGE,
    BloomFilter,
    fingerprint,
    find_duplicate_fingerprints,
)

NUM_KEY_BUCKETS = 2**16


def assign_surrogate_keys(
    df: DataFrame,
    key: Sequence[str],
    surrogate_col: str,
    after: int = 0,
    num_buckets: int = NUM_KEY_BUCKETS,
) -> DataFrame:
    """Assign each row a unique surrogate key above ``after``. A duplicate ``key`` fails the job.

    Keys are hashed into buckets, and bucket ``i`` assigns every ``num_buckets``-th value from
    offset ``i``, in key order. Each task processes only its own buckets, and the values depend
    only on the set of keys, so task retries are deterministic. The values are not consecutive.
    """
    key_sql = ", ".join(map(quoted, key))
    bucket_window = f"OVER (PARTITION BY _lane ORDER BY {key_sql})"
    surrogate_expr = f"""if(row_number() {bucket_window} = rank() {bucket_window},
                    {after + 1:d}L + _lane + (row_number() {bucket_window} - 1) * {num_buckets:d}L,
                    raise_error('A key is repeated: ' || string(struct({key_sql}))))"""
    bucketed_df = df.selectExpr("*", f"{fingerprint(key, num_buckets)} AS _lane")
    return bucketed_df.selectExpr(
        f"{surrogate_expr} AS {quoted(surrogate_col)}", "*"
    ).drop("_lane")


def assign_keys_in_place(
    df: DataFrame,
    key: Sequence[str],
    surrogate_col: str,
    after: int = 0,
    partition_by: Sequence[str] = (),
    suspects: DataFrame | None = None,
) -> DataFrame:
    """Assign keys like ``assign_surrogate_keys``, with enough buckets to make collisions rare.

    A row with no collision takes its bucket's first value without a shuffle. The remaining rows
    are rebalanced by ``partition_by`` for writing. The input is scanned three times, or twice if
    given ``suspects``: a DataFrame with the keys of all rows that may share a fingerprint.
    """
    bloom_filter = BloomFilter.of(
        find_duplicate_fingerprints(df if suspects is None else suspects, key)
    )
    candidates_df, unique_df = bloom_filter.split(df, key)
    ranked_df = assign_surrogate_keys(
        candidates_df, key, surrogate_col, after, FINGERPRINT_RANGE
    )
    surrogate_expr = f"{after + 1:d}L + {fingerprint(key)} AS {quoted(surrogate_col)}"
    return unique_df.selectExpr(surrogate_expr, "*").unionByName(
        rebalance(ranked_df, partition_by)
    )
