"""Queries that run the corpus operators with production settings on a data folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from farehouse.llm import chat, jaccard, packing, toxicity
from farehouse.llm.decontamination import find_leaks
from farehouse.llm.likelihood import score_documents
from farehouse.llm.lines import remove_common_blocks
from farehouse.llm.neighbours import nearest_neighbours
from farehouse.llm.pseudonyms import pseudonymize
from farehouse.llm.substrings import remove_duplicate_substrings
from farehouse.llm.tables import read_corpus_table

SECRET_CONFIG_KEY = "spark.farehouse.pseudonyms.secret"

_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as one training text, with the spans that contribute to the loss."""
    return chat.format_conversations(read_corpus_table(spark, folder, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning sizes and hashes of the turns and loss text."""
    formatted = col("formatted")
    parsed_df = chat.format_conversations(turns).select(
        "conv_id",
        "round_trips",
        length(formatted).cast("long").alias("formatted_chars"),
        chat.INSTRUCT.parse(formatted).alias("turns"),
        chat.extract_loss_text(formatted, col("loss_spans")).alias("loss"),
    )
    serialized_turns_expr = (
        "array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"
    )
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialized_turns_expr}, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "round_trips",
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into checksummed chunks of up to 4,096 ids from the word-level tokenizer."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return packing.tokenize_and_chunk(docs, tokenizer_path, end_id=2).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    return packing.pack_chunks(token_pieces(_read_texts(spark, folder)).drop("ids"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 85% on four-word shingles.
    ``n_links`` is the number of directly linked documents.
    """
    return jaccard.jaccard_join(
        _read_texts(spark, folder), jaccard.SimilarityConfig(4, 85)
    )


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by how well its words are predicted from their neighbours."""
    return score_documents(_read_texts(spark, folder))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document and list the PII types that were replaced.

    The secret is read from ``spark.farehouse.pseudonyms.secret``. The default is public, so anyone
    can reverse its pseudonyms; use it only for testing.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, "for trials only")
    pseudonymized_df = pseudonymize(_read_texts(spark, folder), secret)
    return pseudonymized_df.selectExpr(
        "doc_id", "text", "bigint(size(replaced)) AS n_replaced", "replaced"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find which benchmark items appear in which documents."""
    return find_leaks(
        _read_texts(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th id, excluding self-matches."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing duplicate substrings of at least 100 bytes."""
    return remove_duplicate_substrings(
        _read_texts(spark, folder), min_bytes=100
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    return remove_common_blocks(_read_texts(spark, folder)).selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed", "removed_lines"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation.

    ``predicted`` uses a global threshold of 0.3; ``rejected`` uses a per-language threshold.
    """
    docs = read_corpus_table(spark, folder, "documents")
    train_labels = read_corpus_table(spark, folder, "labels").where(
        f"NOT ({_HELD_OUT})"
    )
    classified_df = toxicity.train_classifier(docs, train_labels).classify(docs)
    return classified_df.selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
        "threshold",
        "rejected",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")
