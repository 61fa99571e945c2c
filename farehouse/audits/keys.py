"""Not-null and uniqueness checks for source table keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farehouse.cleaning.lookups import Lookup
from farehouse.cleaning.trips import RAW_CONTENT_COLUMNS
from farehouse.operators.constraints import count_key_violations
from farehouse.operators.frames import union_all
from farehouse.schemas import FILE_MONTH


def delivery_key_violations(
    load_control: DataFrame, raw: DataFrame, lookups: Mapping[Lookup, DataFrame]
) -> DataFrame:
    """Count not-null and uniqueness violations for each source table's key.

    Trips are keyed by content, and lookups by edition and code.
    """
    checks = {
        "load_control": count_key_violations(load_control, FILE_MONTH),
        "trip_records": count_key_violations(raw, RAW_CONTENT_COLUMNS),
    }
    for lookup, lookup_df in lookups.items():
        standardized = lookup.standardize(lookup_df)
        checks[f"{lookup.name}_lookup"] = count_key_violations(
            standardized, ["edition", lookup.key]
        )
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in checks.items()
    )
