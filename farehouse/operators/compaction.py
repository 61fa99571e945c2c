"""Compact the small files that repeated appends leave in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, map_from_arrays, pmod

from farehouse.functions.text import quoted
from farehouse.operators.aggregate import summarize
from farehouse.session import setting
from farehouse.sources.table import Partition, Table


def compact(table: Table, rows_per_file: int = 500_000) -> list[Partition]:
    """Rewrite and return the partitions that violate the file limits. The data is unchanged.

    A partition may have up to ``ceil(row_count / rows_per_file)`` files, none of them empty or over
    ``2 * rows_per_file`` rows. An interrupted compaction is completed by the next run.
    """
    table.recover()
    target_counts = _get_target_file_counts(table, rows_per_file)
    if not target_counts:
        return []
    partition_key = array(*table.spec.partition_by).cast("array<bigint>")
    target_keys = array(
        *(lit(list(values)).cast("array<bigint>") for values in target_counts)
    )
    num_files = map_from_arrays(target_keys, lit(list(target_counts.values())))[
        partition_key
    ]

    def repartition_into_files(df: DataFrame) -> DataFrame:
        """Salt rows by their position in the source file, so that duplicates are spread out too."""
        salt = expr("hash(_metadata.file_path) + _metadata.row_index")
        return df.repartition(
            sum(target_counts.values()), partition_key, pmod(salt, num_files)
        )

    with setting(
        table.spark, "spark.sql.files.maxRecordsPerFile", str(2 * rows_per_file)
    ):
        table.rewrite(
            table.read_partitions(target_counts), target_counts, repartition_into_files
        )
    return sorted(target_counts)


def _get_target_file_counts(table: Table, rows_per_file: int) -> dict[Partition, int]:
    """Return the target file count for each non-empty partition that needs compaction."""
    data_files = table.data_files()
    partition_by = [quoted(name) for name in table.spec.partition_by]
    if not data_files:
        return {}
    df = table.read().selectExpr(*partition_by, "_metadata.file_path")
    file_stats = summarize(df, [*partition_by, "file_path"], n="count(*)")
    target_counts = {}
    partition_stats = summarize(
        file_stats, partition_by, n="sum(n)", filled="count(*)", most="max(n)"
    ).dropna()
    for (
        *values,
        num_rows,
        num_nonempty_files,
        max_file_rows,
    ) in partition_stats.collect():
        target_count = -(-num_rows // rows_per_file)
        num_files = len(data_files[tuple(values)])
        if (
            num_files > min(target_count, num_nonempty_files)
            or max_file_rows > 2 * rows_per_file
        ):
            target_counts[tuple(values)] = target_count
    return target_counts
