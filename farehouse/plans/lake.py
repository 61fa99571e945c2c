"""Lakehouse layout: a landing zone and three layers of four tables under one root directory.

Bronze stores raw rows, silver stores typed and cleaned rows, and gold stores the star schema.
Bronze is append-only, as is silver unless a month is restated. Three additional derived tables
serve the dashboard.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from farehouse.cleaning.lookups import LOOKUPS, PAYMENT, TRIP_TYPE, ZONE, Lookup
from farehouse.cleaning.refine import REFINED_TRIP
from farehouse.cleaning.trips import HASH_COLUMN, deduplicate_trips
from farehouse.functions.numbers import finite_sum
from farehouse.operators.frames import union_all
from farehouse.plans.star import ROLES, Star
from farehouse.schemas import (
    BIGINT,
    DOUBLE,
    FILE_MONTH,
    INT,
    LOOKUP_POSITION,
    RAW_TRIP,
    STRING,
    TIMESTAMP,
    columns,
)
from farehouse.sources import files
from farehouse.sources.landing import LandingZone
from farehouse.sources.scratch import scratch_folder
from farehouse.sources.table import Table, TableSpec

_LINEAGE_COLUMNS = columns(file_name=STRING, created_on=TIMESTAMP)
_AUDIT_COLUMNS = columns(created_on=TIMESTAMP, modified_on=TIMESTAMP)

BRONZE_TRIPS = TableSpec(columns(RAW_TRIP, _LINEAGE_COLUMNS), FILE_MONTH)

SILVER_TRIPS = TableSpec(
    columns(REFINED_TRIP, _AUDIT_COLUMNS),
    FILE_MONTH,
    key=(HASH_COLUMN,),
    required=(HASH_COLUMN,),
    time_column="pickup_datetime",
)

# Silver table spec for loads from a change feed.
VERSIONED_SILVER = SILVER_TRIPS.with_columns(commit_version=BIGINT)

FACT_TRIPS = TableSpec(
    columns(
        trip_sk=BIGINT,
        trip_id=STRING,
        **{role.key: BIGINT for role in ROLES},
        pickup_datetime=TIMESTAMP,
        dropoff_datetime=TIMESTAMP,
        passenger_count=INT,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        total_amount=DOUBLE,
        extra_charge=DOUBLE,
        trip_duration=DOUBLE,
        average_speed=DOUBLE,
        year=INT,
        month=INT,
    ),
    FILE_MONTH,
    key=("trip_id",),
    surrogate="trip_sk",
    required=("trip_id",),
    time_column="pickup_datetime",
)


def _build_bronze_lookup_spec(lookup: Lookup) -> TableSpec:
    schema = columns(lookup.raw, _LINEAGE_COLUMNS, LOOKUP_POSITION)
    return TableSpec(schema, internal=tuple(LOOKUP_POSITION.names))


def _build_silver_lookup_spec(lookup: Lookup) -> TableSpec:
    typed_columns = columns(**{lookup.key: INT}, **dict.fromkeys(lookup.labels, STRING))
    position_columns = columns(LOOKUP_POSITION, file_name=STRING)
    return TableSpec(
        columns(typed_columns, _AUDIT_COLUMNS, position_columns),
        key=(lookup.key,),
        required=("modified_on",),
        internal=tuple(position_columns.names),
    )


def _build_dimension_spec(lookup: Lookup, *labels: str) -> TableSpec:
    key_types = {lookup.surrogate: BIGINT, lookup.key: INT}
    schema = columns(**key_types, **dict.fromkeys(labels, STRING))
    return TableSpec(
        schema, key=(lookup.key,), surrogate=lookup.surrogate, required=(lookup.key,)
    )


LAYERS = {
    "bronze": {
        **{lookup.table: _build_bronze_lookup_spec(lookup) for lookup in LOOKUPS},
        "trip": BRONZE_TRIPS,
    },
    "silver": {
        **{lookup.table: _build_silver_lookup_spec(lookup) for lookup in LOOKUPS},
        "trip": SILVER_TRIPS,
    },
    "gold": {
        "dim_payment": _build_dimension_spec(PAYMENT, "payment_type"),
        "dim_zone": _build_dimension_spec(
            ZONE, "borough", "service_zone", "zone1", "zone2"
        ),
        "dim_type": _build_dimension_spec(TRIP_TYPE, "trip_type"),
        "fact_trips": FACT_TRIPS,
    },
}

_CUBE_SCHEMA = columns(
    rolled_up=INT,
    period=INT,
    **dict.fromkeys(("borough", "payment_type", "trip_type"), STRING),
    trips=BIGINT,
    **dict.fromkeys(("fare_revenue", "total_revenue", "avg_distance_km"), DOUBLE),
)
_EXTRACT_SCHEMA = columns(
    trip_id=STRING,
    year=INT,
    month=INT,
    pickup_datetime=TIMESTAMP,
    **dict.fromkeys(("trip_distance", "fare_amount", "total_amount"), DOUBLE),
    **dict.fromkeys(("pickup_borough", "pickup_zone", "pickup_service_zone"), STRING),
    **dict.fromkeys(
        ("dropoff_borough", "dropoff_zone", "dropoff_service_zone"), STRING
    ),
    payment_type=STRING,
    trip_type=STRING,
)
DASHBOARD = {
    "cube": TableSpec(_CUBE_SCHEMA),
    "extract": TableSpec(_EXTRACT_SCHEMA, FILE_MONTH),
    "quarantine": BRONZE_TRIPS.with_columns(reasons=STRING),
}

_NAMESPACES = {**LAYERS, "dashboard": DASHBOARD}


@dataclass(frozen=True)
class Lake:
    """A data lake stored under ``root``, with catalog tables named ``<name>_<layer>.<table>``."""

    spark: SparkSession
    root: str
    name: str = "farehouse"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name):
            raise ValueError(
                f"A lake's name has letters, digits and underscores: {self.name!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty, uniquely named temporary lake that lasts until the application exits."""
        return cls(spark, scratch_folder(spark), f"scratch_{uuid.uuid4().hex}")

    @classmethod
    @contextmanager
    def trial(cls, spark: SparkSession) -> Iterator[Lake]:
        """Yield a temporary lake and drop its databases from the catalog on exit."""
        lake = cls.scratch(spark)
        try:
            yield lake
        finally:
            for layer in _NAMESPACES:
                spark.sql(f"DROP DATABASE IF EXISTS {lake.name}_{layer} CASCADE")

    @property
    def landing(self) -> LandingZone:
        """The landing zone where source files are staged before ingestion."""
        return LandingZone(self.spark, f"{self.root}/landing")

    @property
    def fact(self) -> Table:
        """The gold fact table, with one row per trip."""
        return self.table("gold", "fact_trips")

    def table(self, layer: str, name: str) -> Table:
        """Return a table defined in ``LAYERS``, or in ``DASHBOARD`` for the "dashboard" layer."""
        path = files.qualify_path(self.spark, f"{self.root}/{layer}/{name}")
        return Table(
            self.spark, path, _NAMESPACES[layer][name], f"{self.name}_{layer}.{name}"
        )

    def dimension(self, lookup: Lookup) -> Table:
        """Return the gold dimension table for a lookup."""
        return self.table("gold", f"dim_{lookup.table}")

    def checkpoint(self, layer: str, name: str) -> str:
        """Return the checkpoint location for the job that loads a table."""
        return f"{self.root}/checkpoints/{layer}_{name}"

    def read_dimensions(self) -> dict[Lookup, DataFrame]:
        """Read the current contents of the three dimension tables."""
        return {lookup: self.dimension(lookup).read() for lookup in LOOKUPS}

    def star(self) -> Star:
        """Return the gold layer as a star schema for reporting."""
        return Star(self.fact.read(), self.read_dimensions())

    def trips(self, partition_filter: str = "true") -> DataFrame:
        """Return the silver rows for trips in the fact table, with natural instead of surrogate keys.

        ``partition_filter`` is a predicate on year and month that prunes partitions in both tables.
        """
        silver_df = (
            self.table("silver", "trip").read().where(partition_filter).to(REFINED_TRIP)
        )
        fact_keys_df = (
            self.fact.read()
            .where(partition_filter)
            .selectExpr(f"trip_id AS {HASH_COLUMN}")
        )
        return deduplicate_trips(silver_df).join(fact_keys_df, HASH_COLUMN, "left_semi")

    def declare(self, layers: Iterable[str] = tuple(LAYERS)) -> None:
        """Register the layers' namespaces and tables in the catalog if they do not exist.

        Tables are stored outside the namespace location, so dropping a namespace deletes no data.
        """
        root = files.qualify_path(self.spark, self.root)
        for layer in layers:
            namespace = f"{self.name}_{layer}"
            location = f"{root}/catalog/{layer}"
            create_sql = f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :folder"
            self.spark.sql(create_sql, args={"folder": location})
            registered_uri = self.spark.catalog.getDatabase(namespace).locationUri
            if not {location, f"{root}/{layer}"} & {
                registered_uri,
                unquote(registered_uri),
            }:
                raise ValueError(
                    f"{namespace} belongs to another lake, at {registered_uri}."
                )
            for name in _NAMESPACES[layer]:
                self.table(layer, name).declare()

    def inventory(self) -> DataFrame:
        """Summarize each registered table's layout, row count and revenue, reading via the catalog.

        Revenue is reported only for the silver and gold trip tables.
        """
        return union_all(
            self._describe(layer, name) for layer in LAYERS for name in LAYERS[layer]
        )

    def _describe(self, layer: str, name: str) -> DataFrame:
        qualified_name = self.table(layer, name).name
        df = self.spark.table(qualified_name)
        desc_entries = [
            row.col_name for row in self.spark.sql(f"DESC {qualified_name}").collect()
        ]
        partition_columns = [
            entry
            for entry in desc_entries[len(df.columns) :]
            if not entry.startswith("#")
        ]
        has_revenue = layer != "bronze" and "total_amount" in df.columns
        return df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            f"{len(df.columns)} AS column_count",
            f"nullif('{','.join(partition_columns)}', '') AS partitioned_by",
            "count(*) AS row_count",
            f"{finite_sum('total_amount') if has_revenue else 'double(NULL)'} AS total_revenue",
        )
