"""Tests for filtering and joining documents by ID."""

import pytest

from farehouse.llm import frames
from farehouse.llm.frames import join_subset_by_id, semi_join_ids, anti_join_ids
from tests.comparing import get_executed_plan, rows
from tests.llm.corpus import table

IDS = [
    None,
    -(2**63),
    -65,
    -64,
    -1,
    0,
    1,
    62,
    63,
    63,
    64,
    127,
    2**40,
    2**63 - 2,
    2**63 - 1,
]
FILTER_IDS = [-(2**63), -64, -1, 1, 63, 2**40 + 1, 2**63 - 1]


@pytest.mark.parametrize("max_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_semi_join_keeps_and_anti_join_drops_matching_ids(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", max_bytes)
    docs = table(spark, "doc_id long", zip(IDS)).selectExpr(
        "'a' AS word", "doc_id", "7 AS bits"
    )
    ids_df = table(spark, "doc_id long", zip([None, *FILTER_IDS, *FILTER_IDS]))
    assert rows(semi_join_ids(docs, ids_df)) == [
        ("a", n, 7) for n in IDS if n in FILTER_IDS
    ]
    assert rows(anti_join_ids(docs, ids_df)) == [
        ("a", n, 7) for n in IDS if n not in FILTER_IDS
    ]
    assert rows(semi_join_ids(docs, ids_df.limit(0))) == []
    assert rows(anti_join_ids(docs, ids_df.limit(0))) == rows(docs)


@pytest.mark.parametrize(
    ("max_bytes", "filters_first"),
    [(0, False), (1000, True), (2**20, False)],
    ids=["shuffled", "bitmap", "broadcast"],
)
def test_subset_join_is_consistent_across_join_strategies(
    spark, monkeypatch, max_bytes, filters_first
):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", max_bytes)
    docs = table(spark, "doc_id long", zip(IDS)).selectExpr(
        "7 AS bits", "doc_id", "0 AS note"
    )
    notes = {n: f"{n:>500}" for n in FILTER_IDS}
    notes_df = table(spark, "doc_id long, note string", notes.items())
    inner_join_df = join_subset_by_id(docs, notes_df)
    left_join_df = join_subset_by_id(docs, notes_df, keep_others=True)
    assert rows(inner_join_df) == [(n, 7, notes[n]) for n in IDS if n in notes]
    assert rows(left_join_df) == [(n, 7, notes.get(n)) for n in IDS]
    assert ("LeftSemi" in get_executed_plan(inner_join_df)) == filters_first


def test_anti_join_avoids_shuffle_when_id_rows_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", 100_000)
    docs = spark.range(100_000).selectExpr("id AS doc_id", "string(id) AS text")
    filtered_df = anti_join_ids(docs, docs.where("doc_id % 25000 != 0"))
    assert rows(filtered_df, "doc_id") == [(0,), (25_000,), (50_000,), (75_000,)]
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
