"""Tests for sequence packing, covering exact token round trips and solver optimality."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farehouse.llm import queries, tokens
from farehouse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from farehouse.llm.packing_plan import (
    find_exact_fit_combinations,
    nonnegative_least_squares,
    plan_packing,
)
from farehouse.llm.tables import read_corpus_table
from tests.comparing import rows
from tests.llm.corpus import make_documents, make_random_text, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's <|endoftext|> ΟΔΟΣ İ",
    "e \u0301 é\xa0x\x1cy 😀",
    "x" * 3000,
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_regardless_of_cache_state(
    monkeypatch, name
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(1)
    encoder = tokens.Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    for _ in range(6):
        texts = [
            make_random_text(rng, 300),
            *EDGE_CASE_TEXTS,
            "".join(rng.choices("a'sT. 1\t\u0301", k=500)),
        ]
        actual = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [ids.tolist() for ids in actual] == get_reference_token_ids(texts, name)


def test_packed_sequences_round_trip_every_document(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "a " * 127, "a " * 128, make_random_text(rng, 20_000)]
    texts += [make_random_text(rng, rng.randint(1, 90)) for _ in range(400)]
    packed_df = pack_chunks(
        tokenize_and_chunk(make_documents(spark, texts), get_tokenizer_path(), 2, 128),
        128,
    )
    sequences = rows(assemble_sequences(packed_df, pad_id=0, window=128))
    assert [sequence_id for sequence_id, _, _ in sequences] == list(
        range(len(sequences))
    )

    restored = defaultdict(list)
    chunks = rows(packed_df, "doc_id", "start", "length", "sequence_id", "offset")
    for doc_id, start, length, sequence_id, offset in chunks:
        assert start == len(restored[doc_id])
        ids = np.frombuffer(sequences[sequence_id][1], "<u4")
        restored[doc_id] += ids[offset : offset + length].tolist()
    assert list(restored.values()) == [
        [*ids, 2] for ids in get_reference_token_ids(texts)
    ]
    assert sum(len(ids) // 4 for _, ids, _ in sequences) < 1.01 * sum(
        map(len, restored.values())
    )


def test_packs_sample_corpus_contiguously_with_little_padding(spark, sample_dir):
    doc_ids, texts = zip(
        *rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    tokens_by_doc = {
        doc_id: np.array([*ids, 2], "<u4")
        for doc_id, ids in zip(doc_ids, get_reference_token_ids(texts))
    }
    chunks = (
        queries.packed_documents(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk.sequence_id):
        offsets, lengths = zip(
            *((chunk.offset, chunk.length) for chunk in sequence_chunks)
        )
        assert [*offsets, min(sum(lengths), 4096)] == list(
            accumulate(lengths, initial=0)
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert chunks[-1].sequence_id <= 1.02 * total_tokens / 4096


def test_packs_duplicate_and_null_id_rows_and_skips_padding_at_power_of_two_length(
    spark,
):
    values = [(1, "a", 9), (1, "a", 9), (None, "a a a", 9)]
    docs_df = table(spark, "doc_id long, text string, length int", values)
    chunks_df = tokenize_and_chunk(docs_df, get_tokenizer_path(), 2).selectExpr(
        "*", "7 AS key", "7 AS offset"
    )
    packed_df = pack_chunks(chunks_df)
    assert rows(packed_df, "doc_id", "length", "key") == [
        (None, 4, 7),
        (1, 2, 7),
        (1, 2, 7),
    ]
    assert rows(assemble_sequences(packed_df, 0), "length(ids) DIV 4") == [(8,)]
    packed_distinct_df = pack_chunks(chunks_df.distinct())
    assert rows(assemble_sequences(packed_distinct_df, 0), "length(ids) DIV 4") == [
        (4096,)
    ]


def test_empty_input_returns_no_chunks(spark):
    assert rows(pack_chunks(queries.token_pieces(make_documents(spark, [])))) == []


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_optimality_conditions(seed):
    histogram = np.random.default_rng(seed).integers(0, 1000, 49) * (
        np.arange(49) % 7 > 0
    )
    lengths, counts = find_exact_fit_combinations(histogram > 0)
    assert ((lengths * counts).sum(axis=1) == 48).all()
    matrix = np.array([np.bincount(*column, 49) for column in zip(lengths, counts)]).T
    repeats = nonnegative_least_squares(lengths, counts, histogram.astype(float))
    neg_gradient = matrix.T @ (histogram - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and np.abs(neg_gradient[repeats > 0]).max() < 0.01
    )


@pytest.mark.parametrize(
    ("lengths", "times", "most_padding"),
    [
        (
            np.random.default_rng(0).lognormal(4.4, 0.9, 10**5).astype(int) % 512 + 1,
            10**6,
            0.001,
        ),
        (
            np.random.default_rng(0).lognormal(3.0, 0.5, 10**4).astype(int) % 512 + 1,
            1,
            0.01,
        ),
        ([300, 512, 1], 1000, 0.21),
        ([], 1, 0),
    ],
    ids=["huge", "short", "unfillable", "empty"],
)
def test_packing_plan_allocates_one_slot_per_item(lengths, times, most_padding):
    histogram = np.bincount(np.array(lengths, int), minlength=513) * times
    plan = plan_packing(histogram)
    slot_counts = Counter()
    for pattern in plan:
        assert sum(length * count for length, count in pattern.slots.items()) <= 512
        slot_counts.update(
            {length: count * pattern.repeats for length, count in pattern.slots.items()}
        )
    assert [slot_counts[length] for length in range(513)] == histogram.tolist()
    capacity = 512 * sum(pattern.repeats for pattern in plan)
    assert capacity - histogram @ np.arange(513) <= most_padding * capacity
