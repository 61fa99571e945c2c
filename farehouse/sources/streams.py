"""Incremental processing with Structured Streaming.

A checkpoint tracks the files that a step has processed. Each call processes the files that have
arrived since the previous call and returns, so a step can run monthly or every minute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.session import limit_split_size
from farehouse.sources import files

BatchHandler = Callable[[DataFrame], None]

# By default Spark ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files under a path, regardless of file age.

    ``max_bytes`` splits a backlog into micro-batches of about that size (at least one file each).
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(path)


def process_new_rows(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    on_retry: BatchHandler | None = None,
) -> None:
    """Pass each micro-batch of new rows, or updated rows for an aggregation, to ``handler``.

    A batch is committed once ``handler`` returns. If it fails, its exception is re-raised and the
    next call replays the same batch. The replay goes to ``on_retry`` if provided, and otherwise
    to ``handler``, which must then be idempotent.
    """
    failures: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if on_retry and not files.touch(
                stream.sparkSession, f"{checkpoint}/started/{batch_id}"
            ):
                on_retry(batch_df)
            else:
                handler(batch_df)
        except Exception as exc:
            failures.append(exc)
            raise

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    # The file source re-reads the split size from this session's config for each micro-batch.
    with limit_split_size(stream.sparkSession):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if failures:
                raise failures[0] from None
            raise
        finally:
            query.stop()
