"""End-to-end pipeline tests on a synthetic corpus with test cases for every stage."""

import random

import pytest

import corpus_pipeline
from farehouse.llm.tables import read_corpus_table
from farehouse.sources.scratch import materialize
from tests.comparing import rows
from tests.llm.corpus import apply_random_edits, make_random_text, table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score int",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}
TOXIC, COPY, QUOTING, NEAR_COPY, LEAK, BLANK, EMPTY, LONG = range(200, 208)


def write_data_dir(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        table(spark, schema, tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def planted_dir(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = make_random_text(rng, 25)
    unique_text = make_random_text(rng, 50)
    texts = [
        f"{make_random_text(rng, 150)} {'grawlix jarn' * (n % 4 == 0)}"
        for n in range(200)
    ]
    texts += [
        f"jarn {make_random_text(rng, 50)} grawlix",
        texts[1],
        f"{unique_text}\n{texts[2]}",
    ]
    texts += [
        apply_random_edits(rng, texts[3], 1),
        f"{make_random_text(rng, 70)} {benchmark_text}",
        None,
        "",
        make_random_text(rng, 99_999),
    ]
    docs = [(n, text, None, "web", len(text or ""), 7) for n, text in enumerate(texts)]
    docs += [docs[5], (None, "nameless", "en", None, None, None)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    return write_data_dir(
        spark, tmp_path, documents=docs, labels=labels, benchmark=[(0, benchmark_text)]
    )


def test_each_stage_drops_only_expected_documents(spark, planted_dir):
    docs_df = read_corpus_table(spark, planted_dir, "documents")
    expected_dropped_ids = [
        {*range(0, 200, 4), TOXIC},
        {COPY},
        {NEAR_COPY},
        {LEAK},
        set(),
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_dropped_ids, strict=True
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, planted_dir))
        assert {
            doc_id
            for (doc_id,) in set(rows(input_df, "doc_id"))
            - set(rows(docs_df, "doc_id"))
        } == expected
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    assert input_df.where(
        "n_chars != length(text) OR score != 7 OR text LIKE '%\n%'"
    ).isEmpty()
    assert {QUOTING, BLANK, EMPTY, LONG, None} <= {
        doc_id for (doc_id,) in rows(docs_df, "doc_id")
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path))
    assert "sequence_id" in result_df.columns and result_df.isEmpty()
