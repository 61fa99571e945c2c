"""Tests for small file compaction."""

from collections import Counter

import pytest

from farehouse.operators.compaction import compact
from farehouse.schemas import BIGINT, INT, columns
from farehouse.sources.table import Table, TableSpec
from tests.comparing import rows

ITEM_SCHEMA = columns(part=INT, value=BIGINT)


def create_populated_table(spark, partition_by, *partition_sizes):
    """Create a table from one ``(num_rows, num_files)`` pair per partition.

    A third of each partition's rows are duplicates with a null value.
    """
    table = Table.scratch(spark, TableSpec(ITEM_SCHEMA, partition_by))
    for partition, (num_rows, num_files) in enumerate(partition_sizes):
        ids_df = spark.range(0, num_rows, 1, num_files)
        table.append(
            ids_df.selectExpr(
                f"{partition} AS part", "if(id % 3 = 0, NULL, id) AS value"
            )
        )
    return table


def test_compaction_rewrites_only_partitions_over_limits_and_is_idempotent(spark):
    table = create_populated_table(
        spark, ("part",), (90, 9), (950, 40), (150, 2), (450, 1)
    )
    expected_rows = rows(table.read())
    files_before = table.data_files()
    assert compact(table, rows_per_file=100) == [(0,), (1,), (3,)]

    files_after = table.data_files()
    assert (
        rows(table.read()) == expected_rows and files_after[(2,)] == files_before[(2,)]
    )
    assert all(
        len(files_after[(partition,)]) <= max_files
        for partition, max_files in enumerate([1, 10, 2, 5])
    )
    row_counts = Counter(rows(table.read(), "_metadata.file_path"))
    assert (
        len(row_counts) == sum(map(len, files_after.values()))
        and max(row_counts.values()) <= 200
    )
    assert compact(table, rows_per_file=100) == [] and table.data_files() == files_after


@pytest.mark.parametrize(("partition_by", "folder"), [((), ""), (("part",), "part=0")])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, monkeypatch, partition_by, folder
):
    table = create_populated_table(spark, partition_by, (90, 9))
    expected_rows = rows(table.read())

    def fail_during_copy(self, *_):
        spark.range(1).toDF("value").write.parquet(f"{self.path}/{folder}", "overwrite")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_copy_from", fail_during_copy)
        compact(table)
    compact(table)
    assert rows(table.read()) == expected_rows
    assert list(map(len, table.data_files().values())) == [1]
