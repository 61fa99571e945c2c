"""Tests for the corpus operators' shared helpers against pure Python references."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import tasks
from farehouse.llm.arrays import mix64
from farehouse.llm.frames import (
    connected_components,
    deduplicate_by_id,
    with_position,
    workspace,
)
from farehouse.llm.words import (
    hash_normalized_words,
    rebatch_by_bytes,
    hash_whitespace_tokens,
)
from tests.comparing import rows
from tests.llm.corpus import table

TEXTS = st.lists(st.none() | st.text("aAbÉé\0 \t\n\v\x1c\xa0", max_size=40), max_size=6)


@settings(max_examples=200)
@given(TEXTS)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    hashed = hash_whitespace_tokens(pa.array(texts, pa.string()))
    assert hashed.lengths.tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = hashed.values.tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_normalized_word_hashes_ignore_case_and_punctuation():
    raw_hashes, normalized_hashes = hash_normalized_words(
        pa.array(["«Ärger», it’s—“OVER”… ¿ok?!", "ärger it s over ok"])
    )
    assert raw_hashes.tolist() == normalized_hashes.tolist()


def test_rebatch_preserves_rows_and_limits_batch_size():
    texts = ["x" * 100] * 50 + [None, "y" * 5000, ""]
    batches = list(rebatch_by_bytes([pa.record_batch({"text": texts})], size=1000))
    assert pa.Table.from_batches(batches)["text"].to_pylist() == texts
    assert max(map(len, batches)) <= 10


def test_finds_only_duplicate_key_entries_with_skewed_keys(spark):
    entry_dtype = np.dtype([("key", "i8"), ("id", "i8")])
    ids_df = spark.range(0, 30_000, 1, 5)
    keyed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id % 25000) AS key", "id AS doc_id")

    def extract_entries(batches):
        for batch in batches:
            entries = np.empty(len(batch), entry_dtype)
            entries["key"], entries["id"] = (
                mix64(batch["key"].to_numpy()).view("i8"),
                batch["doc_id"],
            )
            yield entries

    counts = Counter(key for key, _ in rows(keyed_df))
    duplicates_df = tasks.find_duplicate_key_entries(
        keyed_df, extract_entries, entry_dtype, expected=10**7
    )
    assert rows(duplicates_df, "id") == sorted(
        (n,) for key, n in rows(keyed_df) if counts[key] > 1
    )


def test_positions_are_running_totals_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with workspace() as materialize:
        positions_df = with_position(
            session.range(1000).repartition(7), ["id"], materialize, weight="id"
        )
        assert rows(positions_df) == [(n, sum(range(n))) for n in range(1000)]


def test_connected_components_labels_long_chains_with_min_node(spark):
    nodes = random.Random(1).sample(range(-200, 200), 120)
    chains = nodes[:100], nodes[100:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(999, 999)]
    with workspace() as materialize:
        actual = rows(
            connected_components(table(spark, "a long, b long", edges), materialize)
        )
    assert actual == sorted(
        (n, min(chain)) for chain in chains for n in chain if n != min(chain)
    )


def test_deduplicate_keeps_one_row_per_id_and_all_null_ids(spark):
    values = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        *[(None, "c", 5)] * 2,
    ]
    docs = table(spark, "doc_id long, text string, row int", values)
    assert rows(deduplicate_by_id(docs)) == [*values[-2:], (1, "b", 2), (2, None, 4)]
