"""Split tokenized documents into chunks and pack the chunks into training sequences.

Only a histogram of chunk lengths is collected to the driver. ``packing_plan`` converts it into
patterns with one slot per chunk, and chunks are assigned to slots by rank within their length
bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from farehouse.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from farehouse.llm.frames import join_by_id, with_position, workspace
from farehouse.llm.packing_plan import Pattern, plan_packing
from farehouse.llm.tasks import (
    Batches,
    Columns,
    counts_to_array,
    map_batches,
    map_groups,
)
from farehouse.llm.tokens import TOKEN_DTYPE, Encoder
from farehouse.llm.words import rebatch_by_bytes
from farehouse.sources.scratch import materialize

# Planning rounds lengths up into at most this many buckets: 8 tokens wide for a window of 4,096.
_LENGTH_BUCKETS = 512


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``window`` tokens.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``, encoded as little-endian uint32. A null text is treated as empty and
    produces only ``end_id``. Every row is a separate document, even with a duplicate or null id.
    Other columns are ignored.

    Args:
        tokenizer_file: Path to a local ``tokenizers`` JSON file. Only needed on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    # Workers retain the broadcast, and so the encoder's word cache, only while their tasks use it.
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_json))

    def tokenize(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, size=2**21):
            tokens = encoder.value.encode(batch["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
            totals = tokens.lengths + 1
            counts = -(-totals // window)
            doc_idx = np.repeat(np.arange(len(batch)), counts)
            start = window * concat_ranges(0, counts)
            length = np.minimum(totals[doc_idx] - start, window)
            chunks = RaggedArray(ids, lengths_to_offsets(length)).to_bytes()
            yield batch["doc_id"].take(doc_idx), start, length, totals[doc_idx], chunks

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(docs.select("doc_id", "text"), tokenize, schema)


def pack_chunks(chunks: DataFrame, window: int = 4096) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset``, both zero-based with no gaps.

    Chunks need ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. They are materialized
    once, and their other columns are joined to the assignments at the end. Chunks in a length
    bucket are assigned in ``doc_id`` and ``start`` order, so the result doesn't depend on
    partitioning. Duplicate rows are all packed, and empty input returns an empty result.
    """
    bucket_width = -(-window // _LENGTH_BUCKETS)
    num_buckets = window // bucket_width
    chunks = chunks.drop("sequence_id", "offset")
    bucket = least(ceil(col("length") / bucket_width), lit(num_buckets))
    length_error = raise_error(lit(f"A piece's length must lie in 1 to {window}."))
    key = when(col("length").between(1, window), bucket).otherwise(length_error)
    row_id = monotonically_increasing_id().alias("number")
    staged = materialize(
        chunks.select(struct("*").alias("piece"), key.alias("key"), row_id)
    )
    plan = plan_packing(counts_to_array(staged.groupBy("key").count(), num_buckets + 1))
    with workspace() as keep:
        metadata = staged.select(
            "key", "piece.doc_id", "piece.start", "piece.length", "number"
        )
        ranked = with_position(metadata, metadata.columns, keep)
        # Safe to broadcast: the plan has only a few rows per length bucket.
        slots = ranked.join(broadcast(_slots(chunks.sparkSession, plan)), "key")
        assigned = slots.where("position >= first AND position < beyond").selectExpr(
            "*", "first_sequence + (position - first) DIV copies AS sequence_id"
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(desc("position"))
        offset = F.sum("length").over(sequence_window) - col("length")
        assignments = materialize(
            assigned.select("number", "sequence_id", offset.alias("offset"))
        )
    return join_by_id(staged, assignments, key="number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and chunk ``lengths``, in order.

    A sequence is padded to ``window`` tokens unless its length is already a power of two.
    """

    def assemble(key: tuple, chunks: Iterator[tuple]) -> Iterator[tuple]:
        _, lengths, ids = zip(*sorted(chunks))
        padding = 0 if sum(lengths).bit_count() == 1 else window - sum(lengths)
        yield *key, b"".join(
            [*ids, np.full(padding, pad_id, TOKEN_DTYPE).tobytes()]
        ), list(lengths)

    rows = packed.select("sequence_id", "offset", "length", "ids")
    schema = "sequence_id long, ids binary, lengths array<long>"
    return map_groups(rows, ["sequence_id"], assemble, schema)


def _slots(spark: SparkSession, plan: list[Pattern]) -> DataFrame:
    """Map ranges of chunk positions, sorted by length bucket, to ranges of sequence ids."""
    first_sequences = lengths_to_offsets([pattern.repeats for pattern in plan]).tolist()
    runs = [
        (key, first_sequence, copies, copies * pattern.repeats)
        for pattern, first_sequence in zip(plan, first_sequences)
        for key, copies in pattern.slots.items()
    ]
    key, first_sequence, copies, count = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    bounds = lengths_to_offsets(count)
    columns = [key, first_sequence, copies, bounds[:-1], bounds[1:]]
    names = ["key", "first_sequence", "copies", "first", "beyond"]
    return spark.createDataFrame(pa.table(columns, names))
