"""Copy source files into the data lake's landing zone without changing any values."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from farehouse.functions.text import quoted
from farehouse.operators.frames import create_empty_df
from farehouse.schemas import FILE_MONTH, RAW_TRIP
from farehouse.session import run_concurrently, limit_split_size
from farehouse.sources import files
from farehouse.sources.control import (
    MonthName,
    mark_partitions_done,
    get_pending_partitions,
)
from farehouse.sources.csv_files import CsvFile, CsvFolder, by_header, dialect
from farehouse.sources.retyping import cast_to_declared_types
from farehouse.sources.table import Table


@dataclass(frozen=True)
class Source:
    """Source file locations. Each path template names a file or directory relative to ``root``."""

    root: str
    trip_file: str = "trips/trips_{year}-{month}.parquet"
    lookup_files: str = "lookups/{lookup}.csv"

    def month(self, year: str, month: str) -> str:
        """Return the path to a month's Parquet file."""
        return f"{self.root}/{self.trip_file.format(year=year, month=month)}"

    def lookup(self, name: str) -> str:
        """Return the path to a lookup's CSV files."""
        return f"{self.root}/{self.lookup_files.format(lookup=name)}"


@dataclass(frozen=True)
class LandingZone:
    """Landing zone layout: ``trips/year=Y/month=MM`` and ``lookups/lookup=NAME``."""

    spark: SparkSession
    root: str

    @property
    def trips(self) -> str:
        """The base directory for trip partitions."""
        return f"{self.root}/trips"

    @property
    def lookups(self) -> str:
        """The base directory for lookups."""
        return f"{self.root}/lookups"

    def month(self, year: str, month: str) -> str:
        """Return a month's partition directory."""
        return f"{self.trips}/year={year}/month={month}"

    def lookup(self, name: str) -> str:
        """Return a lookup's partition directory."""
        return f"{self.lookups}/lookup={name}"


@dataclass(frozen=True)
class LandingResult:
    """Result of landing the enabled months. Missing months have no source file and stay enabled."""

    landed: list[MonthName]
    missing: list[MonthName]


class MonthCopyError(RuntimeError):
    """Existing source files failed to copy. Their months stay enabled; see ``causes`` for why."""

    def __init__(self, source: Source, causes: Mapping[MonthName, Exception]) -> None:
        super().__init__(
            "\n".join(f"{source.month(*m)}: {causes[m]}" for m in sorted(causes))
        )
        self.causes = causes


def land_months(
    source: Source, landing: LandingZone, control_table: Table
) -> LandingResult:
    """Copy all columns of each enabled month that has a source file, then disable the month.

    Each month runs as a separate job because schemas can drift between months. Declared columns
    are cast to their declared types. Nothing is written for a month that is unreadable or needs a
    lossy cast; ``MonthCopyError`` is raised after the other months have finished.
    """
    spark = landing.spark
    control_table.recover()
    pending = get_pending_partitions(control_table.read())
    available = [
        m
        for m in pending
        if _is_numeric_month(m) and files.exists(spark, source.month(*m))
    ]
    failures: dict[MonthName, Exception] = {}

    def copy_month(year: str, month: str) -> None:
        try:
            source_df = spark.read.parquet(source.month(year, month)).drop(*FILE_MONTH)
            df = cast_to_declared_types(source_df, RAW_TRIP)
            df = df.withColumns({"year": lit(year), "month": lit(month)})
            writer = _build_overwrite_writer(df, FILE_MONTH).options(
                **files.ROW_GROUP_OPTIONS
            )
            with limit_split_size(spark):
                writer.parquet(landing.trips, compression="snappy")
        except Exception as exc:
            failures[year, month] = exc

    run_concurrently(spark, [partial(copy_month, *month) for month in available])
    if landed := [month for month in available if month not in failures]:
        control_table.rewrite(mark_partitions_done(control_table.read(), landed))
    if failures:
        raise MonthCopyError(source, failures) from failures[min(failures)]
    return LandingResult(
        available, [month for month in pending if month not in available]
    )


def land_lookup(
    source: Source,
    landing: LandingZone,
    name: str,
    null_text: str = "",
    only_changed: bool = False,
) -> None:
    """Copy a lookup's CSV files, preserving all columns and values and quoting every field.

    Each source file gets its own subdirectory, which later copies overwrite. With
    ``only_changed``, files that haven't been modified since their last copy are skipped.
    """
    spark = landing.spark
    target = landing.lookup(name)
    source_folder = CsvFolder(spark, source.lookup(name), null_text)
    options = {**dialect(null_text), "quoteAll": True}

    def get_output_dir(file: CsvFile) -> str:
        return f"{target}/copy_of={file.label}"

    def get_marker_path(file: CsvFile) -> str:
        return f"{get_output_dir(file)}/_version-{file.version}"

    def copy_files(header: tuple[str, ...], csv_files: list[CsvFile]) -> None:
        fields = [f"fields[{i}] AS {quoted(column)}" for i, column in enumerate(header)]
        df = source_folder.read_alike(csv_files).withColumnRenamed(
            "file_label", "copy_of"
        )
        df = df.sortWithinPartitions("copy_of", "line_no").selectExpr(
            *fields, "copy_of"
        )
        if any(file.has_rows for file in csv_files):
            _build_overwrite_writer(df, ["copy_of"]).csv(target, **options)
        for file in csv_files:
            if not file.has_rows:
                header_only = df.drop("copy_of").limit(0)
                header_only.write.mode("overwrite").csv(get_output_dir(file), **options)
            files.touch(spark, get_marker_path(file))

    pending = [
        f
        for f in source_folder.files()
        if not (only_changed and files.exists(spark, get_marker_path(f)))
    ]
    run_concurrently(
        spark, [partial(copy_files, *group) for group in by_header(pending).items()]
    )


def scan_months(landing: LandingZone, months: Iterable[MonthName]) -> DataFrame:
    """Read the given months from the landing zone with the declared schema.

    Year and month come from the partition paths. Other partitions are never listed, undeclared
    columns are excluded, and months without a partition directory contribute no rows.
    """
    spark = landing.spark
    requested_paths = {
        landing.month(*month) for month in months if _is_numeric_month(month)
    }
    existing_paths = [
        path for path in sorted(requested_paths) if files.exists(spark, path)
    ]
    if not existing_paths:
        return create_empty_df(spark, RAW_TRIP)
    return (
        spark.read.schema(RAW_TRIP)
        .option("basePath", landing.trips)
        .parquet(*existing_paths)
    )


def _is_numeric_month(month: MonthName) -> bool:
    """Check that a manually entered year and month are integers, and so safe to use in a path."""
    return all(re.fullmatch(r"-?[0-9]+", part) for part in month)


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    return writer.mode("overwrite")
