"""Reading the lake's bronze and silver trips by version.

Each load that brought rows is a version, numbered from 1. Its rows carry its ``created_on`` in both
layers, so the tables themselves are the record. Restating a month replaces its silver rows, and
earlier versions of silver then lack them; bronze keeps everything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, unix_micros

from farehouse.functions.numbers import finite_sum
from farehouse.operators.aggregate import summarize
from farehouse.plans.lake import Lake
from farehouse.schemas import FILE_MONTH


@dataclass(frozen=True)
class History:
    """A lake's versions so far, by their load times in microseconds."""

    lake: Lake
    load_times: tuple[int, ...]

    @classmethod
    def of(cls, lake: Lake) -> History:
        """Find the versions in bronze. Only one column is read."""
        times = (
            lake.table("bronze", "trip")
            .read()
            .selectExpr("unix_micros(created_on)")
            .distinct()
        )
        return cls(lake, tuple(sorted(time for (time,) in times.collect())))

    @property
    def latest(self) -> int:
        """The highest version; 0 for an empty lake."""
        return len(self.load_times)

    def changes(self, layer: str) -> DataFrame:
        """A layer's trips as a change feed, which ``farehouse.sources.changes`` can read."""
        times = lit(list(self.load_times)).cast("array<bigint>")
        feed = {
            "change_type": lit("insert"),
            "commit_version": array_position(times, unix_micros("created_on")),
            "commit_timestamp": col("created_on"),
        }
        return self.as_of(layer, self.latest).withColumns(feed)

    def inserted_by(self, layer: str, version: int) -> DataFrame:
        """The rows that one version added. Files of other loads are skipped by their statistics."""
        return (
            self.lake.table(layer, "trip")
            .read()
            .where(f"created_on = {self._time(version)}")
        )

    def as_of(self, layer: str, version: int) -> DataFrame:
        """A layer's trips as they stood after a version. After version 0 there were none."""
        return (
            self.lake.table(layer, "trip")
            .read()
            .where(f"created_on <= {self._time(version)}")
        )

    def monthly_growth(self, layer: str) -> DataFrame:
        """For each version and month, the rows and revenue added by it and stored after it."""
        added = summarize(
            self.changes(layer),
            ["commit_version", *FILE_MONTH],
            n="count(*)",
            revenue=finite_sum("total_amount"),
        )
        seen_by = f"explode(sequence(commit_version, {self.latest}L)) AS version"
        return summarize(
            added.selectExpr("*", seen_by),
            ["version", *FILE_MONTH],
            inserted_rows="sum(if(version = commit_version, n, 0))",
            stored_rows="sum(n)",
            inserted_revenue="sum(if(version = commit_version, revenue, 0))",
            stored_revenue="sum(revenue)",
        ).selectExpr(
            f"'{layer}' AS layer", "*", f"version = {self.latest} AS is_latest"
        )

    def _time(self, version: int) -> str:
        if not 0 <= version <= self.latest:
            raise ValueError(
                f"The lake has no version {version}; its latest is {self.latest}."
            )
        return (
            f"timestamp_micros({self.load_times[version - 1] if version else 'NULL'})"
        )
