"""Bloom filter prefiltering, so that joins and aggregations shuffle only candidate rows.

Keys are hashed to short fingerprints, and the relevant ones are added to a Bloom filter of bounded
size. It has false positives but no false negatives; the exact operation then runs on its matches.
Beyond roughly ten million keys, false positives increase, which affects speed but not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from farehouse.functions.text import quoted
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import union_all
from farehouse.sources.scratch import materialize

FINGERPRINT_RANGE = 2**36

_NUM_WORDS = 2**20
_MASK = " | ".join(f"shiftleft(1L, hash(_print, {probe}) & 63)" for probe in range(4))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as its non-zero 64-bit words. ``words`` is None if it is empty."""

    words: DataFrame | None

    @classmethod
    def of(cls, *fingerprint_dfs: DataFrame) -> BloomFilter:
        """Build a filter from the output of ``get_key_fingerprints`` or ``find_*_fingerprints``."""
        group_exprs = [f"_print % {_NUM_WORDS} AS _word"]
        words_df = materialize(
            summarize(union_all(fingerprint_dfs), group_exprs, _bits=f"bit_or({_MASK})")
        )
        return cls(None if words_df.isEmpty() else words_df)

    def split(self, df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and non-matches. Equal fingerprints stay together."""
        if self.words is None:
            return df.limit(0), df
        hashed_df = df.selectExpr("*", f"{fingerprint(key)} AS _print")
        joined_df = hashed_df.join(
            broadcast(self.words), expr(f"_print % {_NUM_WORDS} = _word"), "left"
        )
        unset_bits = f"(({_MASK}) & ~coalesce(_bits, 0L))"
        columns = list(map(quoted, df.columns))
        candidates_df = joined_df.where(f"{unset_bits} = 0")
        unmatched_df = joined_df.where(f"{unset_bits} != 0")
        return candidates_df.select(columns), unmatched_df.select(columns)

    def catch(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return only the rows whose key may be in the filter."""
        return self.split(df, key)[0]


def fingerprint(key: Sequence[str], num_buckets: int = FINGERPRINT_RANGE) -> str:
    """Build a SQL hash of the key. Equal keys hash equally if their column types match."""
    return f"pmod(xxhash64({', '.join(map(quoted, key))}), {num_buckets:d}L)"


def get_key_fingerprints(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the fingerprint of each row's key."""
    return df.selectExpr(f"{fingerprint(key)} AS _print")


def find_duplicate_fingerprints(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the fingerprints shared by more than one row."""
    return (
        summarize(get_key_fingerprints(df, key), ["_print"], n="count(*)")
        .where("n > 1")
        .drop("n")
    )


def find_differing_fingerprints(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], left_only: bool = False
) -> DataFrame:
    """Return the key fingerprints of rows that occur more often on one side than the other.

    With ``left_only``, only rows that occur more often in ``left_df`` count. Rows sharing a
    fingerprint are compared by a 64-bit checksum of ``left_df``'s columns, which must have the
    same types in ``right_df``. A checksum collision hides a change with probability 1 in 2**64.
    """
    hash_exprs = [
        f"{fingerprint(key)} AS _print",
        f"{_checksum(left_df.columns)} AS checksum",
    ]
    combined_df = left_df.selectExpr(*hash_exprs, "1L AS sign").union(
        right_df.selectExpr(*hash_exprs, "-1L")
    )
    counts_df = summarize(combined_df, ["_print", "checksum"], surplus="sum(sign)")
    return counts_df.where("surplus > 0" if left_only else "surplus != 0").select(
        "_print"
    )


def find_differing_groups(
    left_df: DataFrame, right_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``group_cols`` values of groups whose rows differ between the two sides.

    Sums the checksums used by ``find_differing_fingerprints``, so a task shuffles one row per group.
    """
    quoted_cols = list(map(quoted, group_cols))
    checksum = f"CAST({_checksum(left_df.columns)} AS DECIMAL(20))"
    combined_df = left_df.selectExpr(
        *quoted_cols, f"{checksum} AS _checksum", "1L AS _sign"
    ).union(right_df.selectExpr(*quoted_cols, f"-{checksum}", "-1L"))
    totals_df = summarize(
        combined_df, quoted_cols, _rest="sum(_checksum)", _surplus="sum(_sign)"
    )
    return totals_df.where("_rest != 0 OR _surplus != 0").select(quoted_cols)


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may share a key or fingerprint and those known to be unique."""
    return BloomFilter.of(find_duplicate_fingerprints(df, key)).split(df, key)


def split_match_candidates(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``other_df`` and those whose key is not."""
    cast_key_cols = [
        col(quoted(name)).try_cast(df.schema[name].dataType).alias(name) for name in key
    ]
    return BloomFilter.of(
        get_key_fingerprints(other_df.select(cast_key_cols), key)
    ).split(df, key)


def _checksum(columns: Sequence[str]) -> str:
    # Spark's hash functions skip nulls, so add null flags to detect a value moving to a null column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return f"xxhash64('row', {hash_args})"
