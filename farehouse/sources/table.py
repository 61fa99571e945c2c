"""A Parquet table with an explicit schema, written with Spark's built-in writers.

Concurrent writers are not supported. Writes don't shuffle: rows read from monthly files are already
clustered by month. Call ``rebalance`` first on rows shuffled by a join or an aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from farehouse.functions.text import quoted
from farehouse.operators.constraints import require_not_null
from farehouse.operators.frames import create_empty_df
from farehouse.schemas import columns
from farehouse.session import setting, limit_split_size
from farehouse.sources import files
from farehouse.sources.scratch import scratch_folder, working_folder
from farehouse.sources.streams import stream_parquet

Partition = tuple[int, ...]

# Parquet stores min/max statistics for this timestamp encoding, but not for Spark's default.
_TIMESTAMP_MICROS_CONF = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        schema: All stored columns, including partition columns.
        partition_by: Integer partition columns.
        key: Merge key columns.
        surrogate: A column that upserts populate with a new, stable surrogate key.
        required: Non-nullable columns. A null fails the write.
        time_column: A timestamp column that is constant for each key. Files are sorted by it,
            and merges use it to skip historical data. Requires ``year`` and ``month`` columns.
        internal: Columns used by the jobs but hidden from the catalog.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    required: tuple[str, ...] = ()
    time_column: str | None = None
    internal: tuple[str, ...] = ()

    def with_columns(self, **extra_columns: DataType) -> TableSpec:
        """Return a copy of this spec with additional columns."""
        return replace(self, schema=columns(self.schema, **extra_columns))


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. If registered as ``name``, writes also refresh the catalog."""

    spark: SparkSession
    path: str
    spec: TableSpec
    name: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, spec: TableSpec) -> Table:
        """Create an empty temporary table that lasts until the application ends."""
        return cls(spark, f"{scratch_folder(spark)}/table", spec)

    def has_files(self) -> bool:
        """Return whether the table has ever been written, without triggering a Spark job."""
        return not files.is_empty(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        if not self.has_files():
            return create_empty_df(self.spark, self.spec.schema)
        return (
            self.spark.read.schema(self.spec.schema)
            .parquet(self.path)
            .to(self.spec.schema)
        )

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions. An unpartitioned table is the single partition ``()``."""
        if not self.spec.partition_by:
            return self.read()
        partition_expr = f"array({', '.join(map(quoted, self.spec.partition_by))})"
        in_list = ", ".join(
            f"array({', '.join(map(str, values))})" for values in partitions
        )
        return self.read().where(
            f"{partition_expr} IN ({in_list})" if in_list else "false"
        )

    def data_files(self) -> dict[Partition, list[str]]:
        """Return the sorted file names for each partition. Spark never reuses a file name."""
        files_by_partition = defaultdict(list)
        for path in sorted(self.read().inputFiles()):
            *folders, name = path.split("/")[-1 - len(self.spec.partition_by) :]
            files_by_partition[
                tuple(int(folder.split("=")[1]) for folder in folders)
            ].append(name)
        return dict(files_by_partition)

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a stream."""
        return stream_parquet(self.spark, self.path, self.spec.schema)

    def declare(self) -> None:
        """Register the table in the catalog, preserving any existing data at its path."""
        if self._is_declared():
            return
        public_schema = StructType(
            [c for c in self.spec.schema if c.name not in self.spec.internal]
        )
        partition_columns = ", ".join(self.spec.partition_by)
        files.make_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({public_schema.toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + "LOCATION :path",
            args={"path": self.path},
        )
        if self.has_files():
            self._refresh_catalog()

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing files."""
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.spec.partition_by:
            raise ValueError(f"{self.path} has no partitions.")
        self._write(df, "overwrite")

    def rewrite(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        *transforms: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite partitions, or an entire unpartitioned table, with rows derived from them.

        A listed partition that receives no rows is truncated. Spark deletes old files before the
        new ones are in place, after which the rows could not be recomputed. They are therefore
        staged next to the table first, so that ``recover`` can complete an interrupted rewrite.
        Any ``transforms`` are applied when copying from staging to the table. Without transforms,
        each partition is overwritten with one staged file and the remaining files are moved in.
        """
        with working_folder(self.spark, self._standby_prefix) as staging_dir:
            Table(self.spark, staging_dir, self.spec).append(df)
            for values in partitions:
                segments = [
                    f"{c}={value:d}" for c, value in zip(self.spec.partition_by, values)
                ]
                files.make_folder(self.spark, "/".join([staging_dir, *segments]))
            files.touch(self.spark, f"{staging_dir}/_READY")
            self._copy_from(staging_dir, *transforms)

    def recover(self) -> None:
        """Complete any interrupted ``rewrite``. Call this before a read-modify-write operation."""
        for marker in files.glob_paths(self.spark, f"{self._standby_prefix}*/_READY"):
            staging_dir = marker.removesuffix("/_READY")
            if not files.exists(self.spark, f"{staging_dir}/_COPIED"):
                self._copy_from(staging_dir)

    @property
    def _standby_prefix(self) -> str:
        return f"{self.path.rstrip('/')}.standby-"

    def _copy_from(
        self, staging_dir: str, *transforms: Callable[[DataFrame], DataFrame]
    ) -> None:
        spark = self.spark
        spec = self.spec
        depth = len(self.spec.partition_by)
        smallest_files, other_files = [], []
        for folder in files.glob_paths(spark, staging_dir + "/*=*" * depth):
            if depth and files.is_empty(spark, folder):
                partition_path = "/".join([self.path, *folder.split("/")[-depth:]])
                empty_df = create_empty_df(spark, spec.schema).drop(*spec.partition_by)
                empty_df.write.parquet(partition_path, "overwrite")
            paths = files.glob_paths(spark, f"{folder}/*.parquet")
            paths.sort(key=lambda path: (files.size(spark, path), path))
            smallest_files += paths[:1]
            other_files += paths[1:]
        if depth and other_files and not transforms:
            self._move_from(staging_dir, smallest_files, other_files)
        elif not files.exists(spark, f"{staging_dir}/_REPLACED"):
            df = Table(spark, staging_dir, spec).read()
            for transform in transforms:
                df = transform(df)
            self._write(df, "overwrite")
        else:
            self._refresh_catalog()
        files.touch(spark, f"{staging_dir}/_COPIED")

    def _move_from(
        self, staging_dir: str, smallest_files: list[str], other_files: list[str]
    ) -> None:
        """Overwrite each partition with its smallest staged file, then move in the other files.

        A marker records the overwrite, because repeating it would delete any files already moved.
        """
        spark = self.spark
        depth = len(self.spec.partition_by)
        if not files.exists(spark, f"{staging_dir}/_REPLACED"):
            reader = spark.read.schema(self.spec.schema).option("basePath", staging_dir)
            self._write(reader.parquet(*smallest_files), "overwrite")
            files.touch(spark, f"{staging_dir}/_REPLACED")
        for path in other_files:
            files.move(
                spark, path, "/".join([self.path, *path.split("/")[-1 - depth :]])
            )
        self._refresh_catalog()

    def _write(self, df: DataFrame, mode: str) -> None:
        spec = self.spec
        missing = set(map(str.lower, spec.schema.names)) - set(
            map(str.lower, df.columns)
        )
        if missing:
            raise ValueError(
                f"Rows for {self.path} lack the columns {sorted(missing)}."
            )
        df = require_not_null(df.to(spec.schema), spec.required)
        options = {"partitionOverwriteMode": "dynamic", **files.ROW_GROUP_OPTIONS}
        if spec.time_column:
            df = df.sortWithinPartitions(*spec.partition_by, spec.time_column)
            options |= files.DELTA_ENCODING_OPTIONS
        writer = df.write.options(**options)
        with setting(df.sparkSession, *_TIMESTAMP_MICROS_CONF), limit_split_size(
            df.sparkSession
        ):
            writer.parquet(self.path, mode, list(spec.partition_by), files.COMPRESSION)
        self._refresh_catalog()

    def _is_declared(self) -> bool:
        return self.name is not None and self.spark.catalog.tableExists(self.name)

    def _refresh_catalog(self) -> None:
        if not self._is_declared():
            return
        if self.spec.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)


def write_scratch_table(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Materialize a DataFrame in a new scratch table and read it back."""
    table = Table.scratch(
        df.sparkSession, TableSpec(df.schema.toNullable(), partition_by)
    )
    table.append(df)
    return table.read()
