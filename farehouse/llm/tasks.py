"""Helpers for running NumPy code in Spark tasks and aggregating the results."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import groupby, islice
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.llm.arrays import coalesce_arrays, mix64, run_start_mask
from farehouse.sources import files
from farehouse.sources.scratch import scratch_folder

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence | np.ndarray | pa.Array]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_KEYS_PER_COUNT = 2**22
_ENTRIES_PER_BUCKET = 2**19
_ROWS_PER_BATCH = 512
_BYTES_PER_BATCH = 2**19
_LANES = 32

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and lower the Arrow batch size unless the user has set it.

    With Spark's default limit, copies of a single text batch use hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = scratch_folder(spark)
    path = f"{scratch_dir}/{scratch_dir.rsplit('/', 1)[-1]}.zip"
    fs, hadoop_path = files.resolve(spark, path)
    stream = fs.create(hadoop_path)
    stream.write(archive.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def with_memory_release(results: Iterable[T]) -> Iterator[T]:
    """Yield a task's results, then release unused memory to the operating system.

    Spark reuses Python workers, and the Arrow and NumPy allocators each retain freed memory, so a
    worker would hold the peak usage of both for its lifetime. To avoid this, Arrow shares the
    system allocator with NumPy during the task, and its previous pool is restored afterwards.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    # Broadcasts from the worker's previous task are only dropped when this task starts.
    system_pool.release_unused()
    try:
        yield from results
    finally:
        # Order matters: PyArrow only trims a pool while it is the default.
        system_pool.release_unused()
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()


def map_batches(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    prepare_tasks(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_record_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                pa.array(c, field.type)
                for c, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield from _split_into_batches(pa.table(arrays, schema=arrow_schema))
            # Otherwise these stay in memory while func builds the next batch.
            del columns, arrays

    @wraps(func)
    def run_task(batches: Batches) -> Batches:
        return with_memory_release(to_record_batches(batches))

    return rows.mapInArrow(run_task, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with each group's key and non-key values, and return the rows it yields.

    Unlike ``applyInArrow``, this streams each group's rows, sorted by ``order``, and has negligible
    overhead for small groups.
    """

    @wraps(func)
    def apply_to_groups(batches: Batches) -> Iterator[Columns]:
        output_rows = (
            row for group in _iter_groups(batches, len(keys)) for row in func(*group)
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield list(zip(*chunk))

    return map_batches(
        _repartition_and_sort(rows, keys, order), apply_to_groups, schema
    )


def sort_partitions_by_id(docs: DataFrame) -> DataFrame:
    """Sort each partition by ``doc_id`` to make batch-dependent row routing deterministic.

    Row order after a shuffle is arbitrary. A task retried after executor loss must send every
    record to the same destination as its first attempt, or some records would be missed.
    """
    return docs.sortWithinPartitions("doc_id")


def count_keys(
    rows: DataFrame, extract_keys: Callable[[Batches], Iterable[np.ndarray]]
) -> DataFrame:
    """Return the ``count`` of each extracted integer ``key``, using map-side pre-aggregation."""

    def count_locally(batches: Batches) -> Iterator[Columns]:
        for keys in coalesce_arrays(extract_keys(batches), _KEYS_PER_COUNT):
            unique_keys, counts = np.unique(keys, return_counts=True)
            yield unique_keys.astype(np.int64), counts

    partial_counts = map_batches(rows, count_locally, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def counts_to_array(counts: DataFrame, size: int) -> np.ndarray:
    """Collect ``count_keys`` output into a dense array. Keys must be in ``[0, size)``."""
    table = counts.toArrow()
    dense_counts = np.zeros(size, np.int64)
    dense_counts[table["key"].to_numpy()] = table["count"].to_numpy()
    return dense_counts


def sum_over_tasks(
    rows: DataFrame, partial: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the per-task arrays on the executors and collect only the total to the driver."""
    size = math.prod(shape)
    lane_cols = [f"lane_{n}" for n in range(_LANES)]
    total = np.zeros((-(-size // _LANES), _LANES))

    @wraps(partial)
    def compute_partial_blocks(batches: Batches) -> Iterator[Columns]:
        blocks = np.pad(partial(batches).ravel(), (0, -size % _LANES)).reshape(
            -1, _LANES
        )
        nonzero_ids = np.flatnonzero(blocks.any(axis=1))
        yield nonzero_ids, *np.ascontiguousarray(blocks[nonzero_ids].T, np.float64)

    schema = ", ".join(["strip long", *(f"{lane} double" for lane in lane_cols)])
    block_ids, *sums = (
        map_batches(rows, compute_partial_blocks, schema)
        .groupBy("strip")
        .sum(*lane_cols)
        .toArrow()
    )
    total[block_ids.to_numpy()] = np.column_stack([lane.to_numpy() for lane in sums])
    return total.ravel()[:size].reshape(shape)


def find_duplicate_key_entries(
    docs: DataFrame,
    extract_entries: Callable[[Batches], Iterable[np.ndarray]],
    entry_dtype: np.dtype,
    expected: int,
) -> DataFrame:
    """Return the extracted records whose ``key`` occurs more than once across all partitions.

    Most keys are unique, so records are shuffled as packed binary payloads per hash bucket, and
    only duplicates are expanded into rows. To avoid skew from hot keys, a task that sees a key many
    times sends two records to the key's bucket and spreads the rest, which are known duplicates,
    over salted buckets.

    Args:
        entry_dtype: Record dtype, with a uniformly distributed 64-bit ``key`` field.
        expected: Estimated record count, used to choose the number of buckets.
    """
    num_buckets = expected // _ENTRIES_PER_BUCKET + 1
    packed_dtype = np.dtype((np.void, entry_dtype.itemsize))

    @wraps(extract_entries)
    def pack_entries(batches: Batches) -> Iterator[Columns]:
        packed_entries = (
            entries.view(packed_dtype) for entries in extract_entries(batches)
        )
        for records in coalesce_arrays(packed_entries, _ENTRIES_PER_BUCKET):
            yield _pack_by_bucket(
                records, records.view(entry_dtype)["key"].copy(), num_buckets
            )

    def select_duplicates(batches: Batches) -> Iterator[Columns]:
        for (bucket,), payloads in _iter_groups(batches, 1):
            records = np.frombuffer(
                b"".join(payload for (payload,) in payloads), entry_dtype
            )
            if bucket >= 0:
                order = np.argsort(records["key"])
                matches_previous = ~run_start_mask(records["key"][order])
                records = records[
                    np.sort(order[matches_previous | np.roll(matches_previous, -1)])
                ]
            yield [records[name].copy() for name in entry_dtype.names]

    packed_df = map_batches(
        sort_partitions_by_id(docs), pack_entries, "bucket long, parcel binary"
    )
    arrow_schema = pa.schema(
        [(name, pa.from_numpy_dtype(entry_dtype[name])) for name in entry_dtype.names]
    )
    return map_batches(
        _repartition_and_sort(packed_df, ["bucket"]),
        select_duplicates,
        from_arrow_schema(arrow_schema),
    )


def _split_into_batches(table: pa.Table) -> list[pa.RecordBatch]:
    """Split a table into batches of about ``_BYTES_PER_BATCH``, which the JVM buffers off-heap."""
    return table.to_batches(len(table) * _BYTES_PER_BATCH // max(table.nbytes, 1) + 1)


def _pack_by_bucket(records: np.ndarray, keys: np.ndarray, num_buckets: int) -> Columns:
    """Bucket records by key and return the id and binary payload of each non-empty bucket."""
    order = np.argsort(keys)
    overflow_indices = order[2:][keys[order[2:]] == keys[order[:-2]]]
    bucket_ids = keys % num_buckets
    bucket_ids[overflow_indices] = -1 - int(mix64(keys).sum()) % num_buckets
    bucket_ids = bucket_ids.astype(np.min_scalar_type(-1 - num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    byte_offsets = pa.array(
        np.append(starts, len(order)) * records.itemsize, pa.int32()
    )
    buffers = [*byte_offsets.buffers(), pa.py_buffer(records[order])]
    return bucket_ids[order[starts]], pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    )


def _repartition_and_sort(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    return (
        rows.select(*keys, *value_cols)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order)
    )


def _iter_groups(
    batches: Batches, num_key_cols: int
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    tables = (pa.Table.from_batches([batch]) for batch in batches)
    chunks = (chunk for table in tables for chunk in table.to_batches(_ROWS_PER_BATCH))
    rows = (
        row for chunk in chunks for row in zip(*(c.to_pylist() for c in chunk.columns))
    )
    for key, group_rows in groupby(rows, lambda row: row[:num_key_cols]):
        yield key, (row[num_key_cols:] for row in group_rows)
