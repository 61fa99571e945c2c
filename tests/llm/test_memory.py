"""Tests for executor memory usage outside the JVM heap, during and after tasks."""

import os
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from farehouse.llm import tasks
from farehouse.llm.frames import workspace
from farehouse.llm.tokens import Encoder
from farehouse.sources import files


def test_worker_releases_freed_memory_to_os(spark):
    retained_blocks = spark.sparkContext.broadcast([])

    def get_anon_rss_mb(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    def allocate_memory(batches):
        for _ in batches:
            baseline_mb = get_anon_rss_mb(os.getpid())
            blocks = [np.ones(2**13) for _ in range(4000)]
            # Retain a few blocks after the task so the allocator cannot just trim the top of the heap.
            retained_blocks.value.extend(blocks[::-200])
            yield [os.getpid()], [baseline_mb]

    report_df = tasks.map_batches(
        spark.range(0, 1, 1, 1), allocate_memory, "pid long, before long"
    )
    ((pid, baseline_mb),) = report_df.collect()
    assert get_anon_rss_mb(pid) - baseline_mb < 50


def test_arrow_uses_system_pool_during_task_and_restores_pool_on_failure():
    def fail_midway():
        yield pa.default_memory_pool().backend_name
        raise ValueError

    original_pool = pa.default_memory_pool()
    results = tasks.with_memory_release(fail_midway())
    assert next(results) == "system"
    with pytest.raises(ValueError):
        next(results)
    assert pa.default_memory_pool().backend_name == original_pool.backend_name


@pytest.mark.parametrize(("count", "size"), [(100, 100_000), (3, 3_000_000)])
def test_large_result_is_split_into_small_batches_without_data_loss(
    spark, monkeypatch, count, size
):
    df = spark.range(1)
    blobs = [bytes([n]) * size for n in range(count)]
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, task, schema: list(task(iter([])))
    )
    batches = tasks.map_batches(df, lambda _: [[blobs]], "blob binary")
    assert pa.Table.from_batches(batches)["blob"].to_pylist() == blobs
    assert all(len(batch) == 1 or batch.nbytes < 2**20 for batch in batches)


def test_large_records_are_stored_in_small_parquet_pages(spark):
    digests_expr = "transform(sequence(1, 4096), n -> md5(string(4096 * id + n)))"
    ten_mb_df = spark.range(0, 80, 1, 1).selectExpr(
        f"binary(array_join({digests_expr}, '')) AS b"
    )
    with workspace() as materialize:
        (path,) = materialize(ten_mb_df).inputFiles()
        filesystem, hadoop_path = files.resolve(spark, path)
        parquet = spark._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(filesystem.getConf(), hadoop_path)
        offset_index = reader.readOffsetIndex(reader.getRowGroups()[0].getColumns()[0])
        reader.close()
    assert (
        max(map(offset_index.getCompressedPageSize, range(offset_index.getPageCount())))
        < 2 * 2**20
    )


def test_encoder_caches_new_word_without_copying_existing_cache():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "w7": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = Encoder(tokenizer.to_str())
    peak_bytes = []
    encoder.encode(pa.array([f"w{n}" for n in range(100_000)]))
    for n in range(3):
        tracemalloc.start()
        token_ids = encoder.encode(pa.array([f"new{n} w7"]))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert token_ids.values.tolist() == [0, 1]
    assert min(peak_bytes) < 200_000
