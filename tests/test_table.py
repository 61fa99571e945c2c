"""Tests for table storage, scratch directories and session helpers."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from farehouse.operators.merge import upsert
from farehouse.schemas import INT, STRING, columns
from farehouse.session import run_concurrently, clone_session, setting
from farehouse.sources import files
from farehouse.sources.scratch import materialized, scratch_folder
from farehouse.sources.table import Table, TableSpec
from tests.comparing import data_files, rows
from tests.made_up import make_df

ITEM_SCHEMA = columns(part=INT, label=STRING)


def items(spark, *values):
    return make_df(
        spark, [dict(zip(ITEM_SCHEMA.names, value)) for value in values], ITEM_SCHEMA
    )


def test_table_has_declared_schema_before_and_after_write(spark):
    table = Table.scratch(spark, TableSpec(ITEM_SCHEMA, ("part",)))
    assert (table.read().dtypes, rows(table.read())) == (
        [("part", "int"), ("label", "string")],
        [],
    )
    table.append(
        items(spark, (1, "a")).selectExpr("label", "0 AS surplus", "part AS PART")
    )
    assert rows(table.read()) == [(1, "a")]


def test_overwrite_replaces_only_target_partitions(spark):
    table = Table.scratch(spark, TableSpec(ITEM_SCHEMA, ("part",)))
    table.append(items(spark, (1, "kept"), (2, "old"), (3, "withdrawn")))
    untouched_files = {name for name in data_files(table) if "/part=1/" in name}
    for _ in range(2):
        table.replace_partitions(items(spark, (2, "new"), (4, "added")))
        assert rows(table.read()) == [
            (1, "kept"),
            (2, "new"),
            (3, "withdrawn"),
            (4, "added"),
        ]
    table.rewrite(table.read().where("part = 2"), [(2,), (3,), (5,)])
    assert rows(table.read()) == [(1, "kept"), (2, "new"), (4, "added")]
    table.rewrite(items(spark), [(4,)])
    assert rows(table.read()) == [(1, "kept"), (2, "new")]
    assert untouched_files <= data_files(table)


def test_append_with_missing_column_or_not_null_violation_writes_nothing(spark):
    table = Table.scratch(spark, TableSpec(ITEM_SCHEMA, required=("label",)))
    with pytest.raises(ValueError, match="lack the columns"):
        table.append(items(spark, (1, "a")).drop("part"))
    with pytest.raises(Exception, match="label must not be null"):
        table.append(items(spark, (1, "a"), (2, None)).repartition(2))
    assert rows(table.read()) == []


def test_failed_rewrite_preserves_existing_rows(spark):
    table = Table.scratch(spark, TableSpec(ITEM_SCHEMA, required=("label",)))
    table.append(items(spark, (1, "old")))
    with pytest.raises(Exception, match="label must not be null"):
        table.rewrite(table.read().selectExpr("part", "nullif(label, 'old') AS label"))
    table.recover()
    assert rows(table.read()) == [(1, "old")]


@pytest.mark.parametrize(("partition_by", "folder"), [((), ""), (("part",), "part=1")])
def test_upsert_recovers_rewrite_interrupted_after_deleting_old_files(
    spark, monkeypatch, partition_by, folder
):
    table = Table.scratch(spark, TableSpec(ITEM_SCHEMA, partition_by, key=("label",)))
    table.append(items(spark, (1, "moves"), (1, "stays")))

    def fail_during_copy(self, _staging):
        items(spark).drop(*partition_by).write.parquet(
            f"{self.path}/{folder}", "overwrite"
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_copy_from", fail_during_copy)
        upsert(table, items(spark, (2, "moves")))

    for label in ("later", "latest"):
        upsert(table, items(spark, (1, label)))
    assert rows(table.read()) == [
        (1, "later"),
        (1, "latest"),
        (1, "stays"),
        (2, "moves"),
    ]


@pytest.mark.parametrize("moves_before_failing", [1, 2])
def test_rewrite_resumes_interrupted_file_moves_without_data_loss(
    spark, monkeypatch, moves_before_failing
):
    table = Table.scratch(spark, TableSpec(ITEM_SCHEMA, ("part",)))
    original_move = files.move
    moved_paths = []
    table.append(items(spark, (1, "old"), (2, "kept"), (3, "withdrawn")))
    three_partition_df = spark.range(0, 3, 1, 3).selectExpr(
        "1 AS part", "string(id) AS label"
    )

    def move_then_fail(session, path, target):
        original_move(session, path, target)
        moved_paths.append(target)
        if len(moved_paths) == moves_before_failing:
            raise ConnectionError

    monkeypatch.setattr(files, "move", move_then_fail)
    with pytest.raises(ConnectionError):
        table.rewrite(three_partition_df, [(1,), (3,)])
    table.recover()
    assert rows(table.read()) == [(1, "0"), (1, "1"), (1, "2"), (2, "kept")]
    assert len(moved_paths) == 2


def test_materialized_uses_checkpoint_dir_and_removes_only_its_own_subdir(spark):
    checkpoint_uri = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    checkpoint_dir, sibling_dir = (
        Path(urlparse(uri).path) for uri in (checkpoint_uri, scratch_folder(spark))
    )
    with materialized(items(spark, (1, "a"))) as materialized_df:
        assert rows(materialized_df) == [(1, "a")]
        scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    assert scratch_dir.parent == sibling_dir.parent == checkpoint_dir
    assert sibling_dir.exists() and not scratch_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_is_empty_ignores_metadata_files(spark, tmp_path):
    for name in ("_SUCCESS", ".part.crc"):
        (tmp_path / name).touch()
    assert files.is_empty(spark, str(tmp_path))
    assert files.is_empty(spark, str(tmp_path / "missing"))


def test_overlapping_config_overrides_restore_original_value(spark):
    key = "spark.sql.parquet.outputTimestampType"
    original = spark.conf.get(key)
    first, second = (setting(spark, key, "TIMESTAMP_MILLIS") for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "TIMESTAMP_MILLIS"
    assert spark.conf.get(key) == original


def test_cloned_session_inherits_runtime_config(spark):
    parent = spark.newSession()
    parent.conf.set("fs.example.endpoint", "made up")
    clone = clone_session(parent, {"spark.sql.shuffle.partitions": "77"})
    assert clone.conf.get("fs.example.endpoint") == "made up"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (parent, clone)] == [
        "4",
        "77",
    ]


def test_run_concurrently_completes_other_jobs_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
