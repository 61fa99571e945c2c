"""Read corpus tables from a data folder. Each is a Parquet file or directory, ``<table>.parquet``.

=============  =============================================
documents      doc_id, text, lang, source, n_chars
labels         doc_id, toxic (0 or 1), for some documents
benchmark      item_id, text, and optionally answer
conversations  conv_id, turn, role, text
embeddings     vec_id, embedding (floats or doubles)
=============  =============================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")
