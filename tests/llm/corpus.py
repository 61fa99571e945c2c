"""Documents that are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "ü")]
VOCABULARY = [a + b for a in _SYLLABLES for b in _SYLLABLES]


def table(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def make_random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words. Any two such texts have negligible overlap."""
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + num_deleted] = rng.choices(
            VOCABULARY, k=num_inserted
        )
    return " ".join(words)
