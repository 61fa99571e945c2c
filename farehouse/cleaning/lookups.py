"""Definitions and standardization of the zone, payment and trip type lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farehouse.functions.numbers import parse_code
from farehouse.functions.text import name_part
from farehouse.operators.copies import dedupe_by_key
from farehouse.schemas import RAW_PAYMENT, RAW_TRIP_TYPE, RAW_ZONE

_LINEAGE_COLUMNS = ("created_on", "edition", "file_name", "line_no")


@dataclass(frozen=True, eq=False)
class Lookup:
    """Definition of a lookup table.

    Attributes:
        name: Name used for its files at the source and in the landing directory.
        table: Table name in bronze and silver; the dimension is ``dim_<table>``.
        raw: Source file schema. All columns are strings, and the code column is first.
        key: Natural key column, which holds the parsed code.
        surrogate: Surrogate key column of the dimension.
        labels: Mapping of label names to SQL expressions over the raw columns.
    """

    name: str
    table: str
    raw: StructType
    key: str
    surrogate: str
    labels: Mapping[str, str]

    def standardize(self, bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select each row's parsed code (null if unparseable), labels and lineage columns.

        Labels are trimmed of surrounding spaces only; tabs, case and accents are preserved.
        """
        label_exprs = [f"{expr} AS {name}" for name, expr in self.labels.items()]
        code_expr = f"{parse_code(self.raw.names[0])} AS {self.key}"
        return bronze.selectExpr(code_expr, *label_exprs, *_LINEAGE_COLUMNS, *keep)

    def first_listed(self, df: DataFrame) -> DataFrame:
        """Deduplicate standardized rows by code, keeping its first line in its oldest edition."""
        return self._one_per_code(df, "edition")

    def last_listed(self, df: DataFrame) -> DataFrame:
        """Deduplicate standardized rows by code, keeping its first line in its latest edition."""
        return self._one_per_code(df, "-bigint(edition)")

    def _one_per_code(self, df: DataFrame, edition_order: str) -> DataFrame:
        valid_df = df.where(f"{self.key} IS NOT NULL")
        return dedupe_by_key(
            valid_df, [self.key], [edition_order, "file_name", "line_no"]
        )


ZONE = Lookup(
    name="zone",
    table="zone",
    raw=RAW_ZONE,
    key="zone_id",
    surrogate="zone_sk",
    labels={
        "borough": "trim(borough)",
        "zone1": name_part("trim(zone)", 0),
        "zone2": name_part("trim(zone)", 1),
        "service_zone": "trim(service_zone)",
    },
)

PAYMENT = Lookup(
    name="payment",
    table="payment",
    raw=RAW_PAYMENT,
    key="payment_type_id",
    surrogate="payment_type_sk",
    labels={"payment_type": "trim(payment_type)"},
)

TRIP_TYPE = Lookup(
    name="trip_type",
    table="type",
    raw=RAW_TRIP_TYPE,
    key="trip_type_id",
    surrogate="trip_type_sk",
    labels={"trip_type": "trim(description)"},
)

LOOKUPS = (PAYMENT, ZONE, TRIP_TYPE)
