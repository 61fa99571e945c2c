"""Exact substring deduplication using a distributed suffix array.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the leading
position with the smallest hash, so identical windows have their anchors at the same offset.
Windows that share an anchor form a *segment*. Only suffixes that start at anchors are sorted,
about one in 35, but every duplicate window is still found.

1. Exact duplicates of earlier documents and anchors with a unique prefix skip the sort.
2. The remaining suffixes are range-partitioned by prefix, using bounds sampled by Spark. Ties are
   broken by position, so a passage that appears in every document does not cause skew.
3. Each bucket sorts its suffixes and their left contexts with multikey quicksort. Windows that
   match on both sides of the anchor are identical, and all but the earliest are duplicates.
4. A window that matches its bucket's first or last suffix may have duplicates in other buckets.
   The earliest occurrences from each bucket are shuffled together and compared in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from farehouse.llm.arrays import (
    sliding_uint64,
    hash_spans,
    lengths_to_offsets,
    run_start_mask,
)
from farehouse.llm.frames import (
    MaterializeFn,
    select_non_null_texts,
    join_subset_by_id,
    deduplicate_by_id,
    anti_join_ids,
    workspace,
)
from farehouse.llm.string_sort import SortedStrings, common_prefix
from farehouse.llm.tasks import (
    Batches,
    Columns,
    sort_partitions_by_id,
    map_batches,
    map_groups,
    find_duplicate_key_entries,
)
from farehouse.llm.words import rebatch_by_bytes, to_utf8_bytes
from farehouse.operators.aggregate import summarize
from farehouse.sources.scratch import materialize

# ``place`` packs the anchor position, then one byte each for its max and min offset in a window.
_ANCHOR_DTYPE = np.dtype([("key", "i8"), ("doc_id", "i8"), ("place", "i8")])

# A row with a null suffix is a confirmed duplicate span.
_SEGMENTS_SCHEMA = (
    "doc_id long, start int, end int, anchor int, suffix binary, before binary"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, bucket_rows: int = 60_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Matches are computed on the
    original input and never cross document boundaries. Adds or overwrites two columns:
    ``removed_spans``, the merged half-open byte ranges ``[start, end)`` that were removed, and
    ``kept``, the remaining UTF-8 bytes. ``kept`` is binary because a span may end mid-character.

    Null text is treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows
    with a null id are excluded from matching and keep their text. Empty input gives empty output.

    Args:
        bucket_rows: Approximate number of suffixes sorted per task. Does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("A repeat has at least two bytes.")
    docs = deduplicate_by_id(docs)
    texts = select_non_null_texts(docs).where(octet_length("text") >= min_bytes)
    with workspace() as materialize_fn:
        spans = materialize(
            _merge_spans(
                _find_duplicate_spans(
                    texts, _WindowMatcher(min_bytes), bucket_rows, materialize_fn
                )
            )
        )
    docs_with_spans = join_subset_by_id(docs, spans, keep_others=True)
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", expr("nvl(removed_spans, array())")
    )
    # Latin-1 maps each byte to one character, so array_join can concatenate the binary slices.
    kept_bytes_expr = """transform(array(binary(nvl(text, ''))), whole -> if(size(removed_spans) = 0, whole,
        encode(array_join(zip_with(
            array_prepend(removed_spans.end, 0), array_append(removed_spans.start, length(whole)),
            (a, b) -> decode(substring(whole, a + 1, b - a), 'ISO-8859-1')
        ), ''), 'ISO-8859-1')))[0]"""
    return docs_with_spans.withColumn("kept", expr(kept_bytes_expr))


@dataclass(frozen=True)
class _WindowMatcher:
    """Executor-side logic for matching windows of ``length`` bytes."""

    length: int

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor within its window."""
        return min(2 * self.length // 3, 255)

    def anchors(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield anchors, keyed by a hash of the bytes at the anchor that all its windows contain."""
        prefix_length = self.length - self.reach
        # The multiplier's trailing zeros exclude bytes beyond the prefix from the hash.
        multiplier = np.uint64(
            (0x9E3779B97F4A7C15 << 8 * max(8 - prefix_length, 0)) % 2**64
        )
        for batch in rebatch_by_bytes(batches, size=2**16):
            encoded_texts = to_utf8_bytes(batch["text"])
            data = b"".join(encoded_texts)
            offsets = lengths_to_offsets([len(text) for text in encoded_texts])
            minimizers = (sliding_uint64(data) * multiplier).view(np.int64)
            minimizers &= -(1 << 32)
            minimizers |= np.arange(len(data))
            covered = 1
            while covered <= self.reach:
                step = min(covered, self.reach + 1 - covered)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            # A run of window starts ends when the anchor changes or at a document boundary.
            is_run_start = np.append(run_start_mask(minimizers), True)
            is_run_start[offsets[:-1]] = is_run_start[offsets[1:] - self.length + 1] = (
                True
            )
            boundaries = np.flatnonzero(is_run_start)
            first_start = boundaries[:-1]
            last_start = boundaries[1:] - 1
            doc_index = np.searchsorted(offsets, first_start, "right") - 1
            in_bounds = last_start + self.length <= offsets[doc_index + 1]
            first_start = first_start[in_bounds]
            last_start = last_start[in_bounds]
            doc_index = doc_index[in_bounds]
            anchor = minimizers[first_start] & 0xFFFFFFFF
            entries = np.empty(len(anchor), _ANCHOR_DTYPE)
            entries["key"] = hash_spans(
                data, anchor, np.full(len(anchor), prefix_length)
            ).view(np.int64)
            entries["doc_id"] = batch["doc_id"].to_numpy()[doc_index]
            entries["place"] = (
                (anchor - offsets[doc_index]) << 16
                | (anchor - first_start) << 8
                | anchor - last_start
            )
            yield entries

    def segments(self, batches: Batches) -> Iterator[Columns]:
        """Yield the segments listed in ``places``, resolving duplicates within a chunk locally."""
        reach = self.reach
        width = self.reach + self.length
        for batch in rebatch_by_bytes(batches):
            encoded_texts = to_utf8_bytes(batch["text"])
            data = np.frombuffer(
                b"".join([bytes(reach), *encoded_texts, bytes(self.length)]), np.uint8
            )
            offsets = lengths_to_offsets([len(text) for text in encoded_texts])
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["places"].value_lengths().to_numpy()
            )
            packed_anchors = batch["places"].flatten().to_numpy()
            for chunk in np.array_split(
                np.arange(len(packed_anchors)), len(packed_anchors) // 2**16 + 1
            ):
                doc_index = doc_indices[chunk]
                packed = packed_anchors[chunk]
                doc_id = batch["doc_id"].to_numpy()[doc_index]
                anchor = packed >> 16
                max_offset = packed >> 8 & 255
                min_offset = packed & 255
                start = anchor - max_offset
                end = anchor - min_offset + self.length
                context = sliding_window_view(data, width)[offsets[doc_index] + anchor]
                column = np.arange(width)
                context[
                    (column < reach - max_offset[:, None])
                    | (column >= width - min_offset[:, None])
                ] = 0
                dedup_keys = np.column_stack(
                    [context, max_offset.astype(np.uint8), min_offset.astype(np.uint8)]
                )
                is_duplicate = pd.Index(
                    _matrix_to_binary(dedup_keys).dictionary_encode().indices.to_numpy()
                ).duplicated()
                yield _span_rows(
                    doc_id[is_duplicate], start[is_duplicate], end[is_duplicate]
                )
                is_first = ~is_duplicate
                context_columns = _matrix_to_binary(
                    context[is_first, reach:]
                ), _matrix_to_binary(context[is_first, reach - 1 :: -1])
                yield doc_id[is_first], start[is_first], end[is_first], anchor[
                    is_first
                ], *context_columns

    def settle_bucket(self, batches: Batches) -> Iterator[Columns]:
        """Yield a bucket's duplicate spans, plus its boundary windows as single-window segments."""
        pending_batches = []
        for batch in batches:
            yield batch.filter(batch["suffix"].is_null()).columns
            pending_batches.append(batch.filter(batch["suffix"].is_valid()))
        if not sum(map(len, pending_batches)):
            return
        rows = pa.concat_batches(pending_batches).sort_by(
            [("doc_id", "ascending"), ("anchor", "ascending")]
        )
        pending_batches.clear()
        doc_id, start, end, anchor = (column.to_numpy() for column in rows.columns[:4])
        suffixes = _binary_to_matrix(rows["suffix"], self.length)
        left_contexts = _binary_to_matrix(rows["before"], self.reach)
        sorted_right = SortedStrings(suffixes)
        sorted_left = SortedStrings(left_contexts)
        boundary_lcp = np.maximum(
            *(
                common_prefix(suffixes, bound)
                for bound in (sorted_right.first, sorted_right.last)
            )
        )
        max_offset = anchor - start
        min_offset = anchor + self.length - end
        span_start, span_end = end.copy(), start.copy()
        for left_len in range(self.reach + 1):
            right_len = self.length - left_len
            row_indices = np.flatnonzero(
                (min_offset <= left_len) & (left_len <= max_offset)
            )
            window_keys = sorted_right.classes(right_len, row_indices) * (
                len(anchor) + 1
            ) + sorted_left.classes(left_len, row_indices)
            is_duplicate = pd.Index(window_keys).duplicated()
            duplicate_rows = row_indices[is_duplicate]
            first_rows = row_indices[~is_duplicate]
            span_start[duplicate_rows] = anchor[duplicate_rows] - left_len
            span_end[duplicate_rows] = np.maximum(
                span_end[duplicate_rows], anchor[duplicate_rows] + right_len
            )
            boundary_rows = first_rows[boundary_lcp[first_rows] >= right_len]
            window = np.hstack(
                [
                    left_contexts[boundary_rows, :left_len][:, ::-1],
                    suffixes[boundary_rows, :right_len],
                ]
            )
            window_start = anchor[boundary_rows] - left_len
            empty_context = np.zeros((len(boundary_rows), self.reach), np.uint8)
            context_columns = _matrix_to_binary(window), _matrix_to_binary(
                empty_context
            )
            yield doc_id[
                boundary_rows
            ], window_start, window_start + self.length, window_start, *context_columns
        has_duplicate = span_start < span_end
        yield _span_rows(
            doc_id[has_duplicate], span_start[has_duplicate], span_end[has_duplicate]
        )


def _find_duplicate_spans(
    texts: DataFrame,
    matcher: _WindowMatcher,
    bucket_rows: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return ``(doc_id, start, end)`` spans that cover exactly the duplicates and may overlap."""
    digests = materialize_fn(
        texts.selectExpr(
            "doc_id", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS end"
        )
    )
    digest_groups = summarize(
        digests, ["digest"], original="min(doc_id)", copies="count(*)"
    )
    exact_duplicates = digests.join(
        materialize_fn(digest_groups.where("copies > 1")), "digest"
    ).where("doc_id != original")
    exact_duplicates = materialize_fn(
        exact_duplicates.selectExpr("doc_id", "0 AS start", "end")
    )

    distinct_texts = anti_join_ids(texts, exact_duplicates)
    estimated_anchors = 2 * (digests.agg(F.sum("end")).first()[0] or 0) // matcher.reach
    anchors = find_duplicate_key_entries(
        distinct_texts, matcher.anchors, _ANCHOR_DTYPE, estimated_anchors
    )
    anchors_by_doc = materialize_fn(
        summarize(anchors, ["doc_id"], places="sort_array(collect_list(place))")
    )
    num_buckets = (
        anchors_by_doc.selectExpr("sum(size(places))").first()[0] or 0
    ) // bucket_rows + 1

    segments = map_batches(
        sort_partitions_by_id(join_subset_by_id(texts, anchors_by_doc)),
        matcher.segments,
        _SEGMENTS_SCHEMA,
    )
    partitioned_segments = segments.repartitionByRange(
        num_buckets, "suffix", "doc_id", "start"
    )
    bucket_results = materialize_fn(
        map_batches(partitioned_segments, matcher.settle_bucket, _SEGMENTS_SCHEMA)
    )
    boundary_windows = bucket_results.where("suffix IS NOT NULL")
    # Each bucket emits a given window at most once, so these keys are not skewed.
    partitioned_windows = boundary_windows.repartition(
        boundary_windows.count() // bucket_rows + 1, "suffix"
    )
    boundary_results = map_batches(
        partitioned_windows, matcher.settle_bucket, _SEGMENTS_SCHEMA
    )
    return (
        bucket_results.union(boundary_results)
        .where("suffix IS NULL")
        .select(exact_duplicates.columns)
        .union(exact_duplicates)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""

    def merge_spans(key: tuple, doc_spans: Iterator[tuple]) -> Iterator[tuple]:
        merged: list[tuple[int, int]] = []
        for start, end in sorted(doc_spans):
            if not merged or start > merged[-1][1]:
                merged.append((start, end))
            elif end > merged[-1][1]:
                merged[-1] = merged[-1][0], end
        yield *key, merged

    return map_groups(
        spans, ["doc_id"], merge_spans, f"doc_id long, removed_spans {_SPANS_TYPE}"
    )


def _span_rows(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> Columns:
    nulls = pa.nulls(len(doc_id), pa.binary())
    return doc_id, start, end, start, nulls, nulls


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def _binary_to_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert fixed-width Arrow binary values to a byte matrix with one row per value."""
    data = values.cast(pa.binary(width)).buffers()[1]
    return np.frombuffer(data, np.uint8, len(values) * width).reshape(-1, width)
