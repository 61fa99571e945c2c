"""Star schema with one trip fact table and three dimensions used in four roles."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from farehouse.cleaning.lookups import PAYMENT, TRIP_TYPE, ZONE, Lookup
from farehouse.cleaning.refine import refine_and_deduplicate_trips
from farehouse.cleaning.trips import HASH_COLUMN
from farehouse.operators.frames import broadcast_if_small
from farehouse.session import run_concurrently


@dataclass(frozen=True)
class DimensionRole:
    """A dimension role: ``code`` is silver's natural key and ``key`` is the fact's foreign key."""

    code: str
    key: str
    lookup: Lookup


PICKUP_ROLE = DimensionRole("pickup_zone_id", "pickup_zone_sk", ZONE)
DROPOFF_ROLE = DimensionRole("dropoff_zone_id", "dropoff_zone_sk", ZONE)
TRIP_TYPE_ROLE = DimensionRole("trip_type_id", "trip_type_sk", TRIP_TYPE)
PAYMENT_ROLE = DimensionRole("payment_id", "payment_type_sk", PAYMENT)
ROLES = (PICKUP_ROLE, DROPOFF_ROLE, TRIP_TYPE_ROLE, PAYMENT_ROLE)


@dataclass(frozen=True)
class Star:
    """Fact and dimension DataFrames for reports, either read from storage or built on the fly."""

    fact: DataFrame
    dimensions: Mapping[Lookup, DataFrame]

    @classmethod
    def preview(cls, raw_df: DataFrame, lookups: Mapping[Lookup, DataFrame]) -> Star:
        """Build the star schema for an initial load of one batch, without writing it."""
        dimensions = {
            lookup: lookup.first_listed(lookup.standardize(lookup_df)).selectExpr(
                f"bigint({lookup.key}) AS {lookup.surrogate}",
                lookup.key,
                *lookup.labels,
            )
            for lookup, lookup_df in lookups.items()
        }
        return cls(with_natural_keys(refine_and_deduplicate_trips(raw_df)), dimensions)

    def where(self, condition: str) -> Star:
        """Return a copy with the fact rows filtered. Month predicates enable partition pruning."""
        return Star(self.fact.where(condition), self.dimensions)

    def label(self, df: DataFrame, role: DimensionRole, **attributes: str) -> DataFrame:
        """Join a role's dimension attributes, e.g. ``label(df, PICKUP_ROLE, origin="borough")``.

        Uses a left join, so unmatched rows are kept with null attributes.
        """
        dimension_df = self.dimensions[role.lookup].selectExpr(
            f"{role.lookup.surrogate} AS {role.key}",
            *[f"{column} AS {alias}" for alias, column in attributes.items()],
        )
        return df.join(dimension_df, role.key, "left")

    def with_broadcasts(self) -> Star:
        """Return a copy with broadcast hints on small dimensions to avoid shuffling fact rows."""
        tasks = [partial(broadcast_if_small, df) for df in self.dimensions.values()]
        hinted_dfs = run_concurrently(self.fact.sparkSession, tasks)
        return Star(self.fact, dict(zip(self.dimensions, hinted_dfs)))

    def with_codes(self) -> DataFrame:
        """Return the fact rows with the natural key for each of the four foreign keys."""
        star = self.with_broadcasts()
        df = star.label(star.fact, PICKUP_ROLE, pickup_zone_id="zone_id")
        df = star.label(df, DROPOFF_ROLE, dropoff_zone_id="zone_id")
        df = star.label(df, TRIP_TYPE_ROLE, trip_type_id="trip_type_id")
        return star.label(df, PAYMENT_ROLE, payment_type_id="payment_type_id")


def with_natural_keys(trips_df: DataFrame) -> DataFrame:
    """Build fact rows with natural keys as foreign keys, for use without stored dimensions."""
    key_exprs = [f"bigint({role.code}) AS {role.key}" for role in ROLES]
    keyed_df = trips_df.selectExpr(f"{HASH_COLUMN} AS trip_id", *key_exprs, "*")
    return keyed_df.drop(HASH_COLUMN, *[role.code for role in ROLES])
