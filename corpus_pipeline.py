"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every
stage except the last preserves its input columns. See the operators in ``farehouse.llm`` for how
nulls and duplicate rows are handled. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from farehouse.llm.decontamination import drop_contaminated
from farehouse.llm.frames import workspace
from farehouse.llm.jaccard import SimilarityConfig, drop_near_duplicates
from farehouse.llm.lines import remove_common_blocks
from farehouse.llm.packing import pack_chunks
from farehouse.llm.queries import token_pieces
from farehouse.llm.tables import read_corpus_table
from farehouse.llm.toxicity import train_classifier


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels`` and per-language thresholds."""
    return train_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_rejected(docs)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text blocks seen in an earlier document and recompute ``n_chars`` for modified rows.

    Documents reduced to whitespace are dropped. Documents that were already blank are kept.
    """
    nested_docs = docs.select("doc_id", "text", struct("*").alias("row"))
    is_unchanged = size("removed_lines") == 0
    deduplicated = remove_common_blocks(nested_docs).where(
        is_unchanged | col("text").rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduplicated.select(updated_row.alias("row")).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a 4,096-token sequence."""
    return pack_chunks(token_pieces(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace() as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own output, so the result survives workspace cleanup.
        return final_stage(spark, docs, sf_dir)
