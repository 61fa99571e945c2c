"""Materialize intermediate results on shared storage so that they survive executor loss.

Scratch directories are created under ``spark.checkpoint.dir``. Each gets a unique random name,
and only directories created by this module are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farehouse.session import setting
from farehouse.sources import files


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors and deleted on application exit."""
    folder = _create_folder(spark, _scratch_prefix(spark))
    fs, hadoop_path = files.resolve(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def working_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new directory whose path starts with ``prefix``. It is deleted only on success."""
    folder = _create_folder(spark, prefix)
    yield folder
    fs, hadoop_path = files.resolve(spark, folder)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute a DataFrame once, truncating its lineage and giving later plans its actual size."""
    return _write_and_read(df, scratch_folder(df.sparkSession), compression)


@contextmanager
def materialized(
    df: DataFrame, compression: str | None = None, **options: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but for long-running jobs: storage is freed when the block succeeds.

    ``options`` are passed to the Parquet writer.
    """
    with working_folder(df.sparkSession, _scratch_prefix(df.sparkSession)) as folder:
        yield _write_and_read(df, folder, compression, **options)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    # Let AQE coalesce partitions, or a small cached aggregate would keep every shuffle partition.
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with setting(df.sparkSession, conf_key, "true"):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_read(
    df: DataFrame, folder: str, compression: str | None, **options: str
) -> DataFrame:
    df.write.mode("append").options(**options).parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _create_folder(spark: SparkSession, prefix: str) -> str:
    folder = f"{prefix}{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    return folder


def _scratch_prefix(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    return f"{base_dir.rstrip('/')}/farehouse-"
