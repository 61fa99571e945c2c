"""Score documents for toxicity with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from farehouse.llm.arrays import RaggedArray
from farehouse.llm.frames import (
    MaterializeFn,
    join_by_id,
    deduplicate_by_id,
    semi_join_ids,
    anti_join_ids,
    workspace,
)
from farehouse.llm.tasks import (
    Batches,
    Columns,
    count_keys,
    counts_to_array,
    map_batches,
    prepare_tasks,
    with_memory_release,
)
from farehouse.llm.text_cnn import NUM_WORD_IDS, TextCnn, compute_word_log_odds
from farehouse.llm.words import (
    distinct,
    hash_normalized_words,
    build_shingle_sets,
    rebatch_by_bytes,
)
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import broadcast_if_small, union_all
from farehouse.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_SCORE_STEPS = 20

# Minimum Jaccard similarity (in percent) and shingle size (in words) for near-duplicate detection.
_COPY_PERCENT, _SHINGLE_WORDS = 80, 5

# Regularization penalty, in errors per unit of distance from the default threshold.
_PRIOR_STRENGTH = 8


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained network and the ``threshold`` for each ``lang`` with labelled examples."""

    network: Broadcast[TextCnn]
    thresholds: DataFrame

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, ``threshold`` and ``rejected`` (``score >= threshold``).

        The score depends only on the full ``text``; null text is scored as empty. A ``lang`` that
        is null or had no labels uses the default threshold. All rows are returned, including
        duplicates, without a shuffle.
        """
        prepare_tasks(docs.sparkSession)
        network = self.network

        def score_texts(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_bytes([pa.record_batch([texts], ["text"])])
            scores = [
                network.value.scores(_word_ids(hash_normalized_words(b["text"])))
                for b in batches
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return with_memory_release(map(score_texts, batches))

        # Stop Spark from inlining the UDF into a downstream filter and scoring every text twice.
        score = toxicity.asNondeterministic()("text")
        scored = docs.drop("threshold").withColumn("score", score)
        thresholds = broadcast_if_small(self.thresholds)
        joined = scored.join(
            thresholds, scored["lang"] == thresholds["lang"], "left"
        ).drop(thresholds["lang"])
        threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
        return joined.withColumns(
            {"threshold": threshold, "rejected": col("score") >= threshold}
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, returning only the input columns."""
        rows = docs.select(struct("*").alias("row"), "text", "lang")
        return self.classify(rows).where("NOT rejected").select("row.*")


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_words: int = 2_500_000,
    steps: int = 500,
) -> ToxicityClassifier:
    """Train a classifier on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Exact duplicates and most near duplicates are removed within each label, each only after
    comparison with the retained text. Word counts and thresholds use all remaining examples.
    Invalid or null labels and null ids are ignored; an id with conflicting labels counts as toxic.
    If only one label occurs, it is predicted for every text. With no labels, nothing is toxic.

    Args:
        max_rows: Maximum rows per label in the sample used to fit the filters.
        max_words: Maximum words per label in that sample, excluding the label's first row.
        steps: Number of gradient steps.
    """
    sc = docs.sparkSession.sparkContext
    with workspace() as materialize_fn:
        examples = _build_examples(docs, labels, materialize_fn)
        label_counts = dict(examples.groupBy("toxic").count().collect())
        positive_rate = label_counts.get(1, 0) / max(sum(label_counts.values()), 1)
        network, doc_freqs = TextCnn.constant(positive_rate), np.zeros(
            (NUM_WORD_IDS, 2), np.float32
        )
        if 0 < positive_rate < 1:
            doc_freqs = _count_document_frequencies(examples)
            network.evidence = compute_word_log_odds(doc_freqs, positive_rate)
            texts, toxic = _sample_examples(examples, max_rows, max_words)
            log_odds = [
                _leave_one_out_log_odds(*example, doc_freqs, positive_rate)
                for example in zip(texts, toxic)
            ]
            network.fit(
                texts, RaggedArray.of(log_odds, np.float32), toxic, positive_rate, steps
            )
        # Both broadcasts have a fixed size: 12 MB and 16 MB respectively.
        network_bc = sc.broadcast(network)
        doc_freqs_bc = sc.broadcast(doc_freqs)
        thresholds = materialize(
            calibrate(
                _compute_example_scores(
                    examples, network_bc, doc_freqs_bc, positive_rate
                )
            )
        )
        doc_freqs_bc.unpersist()
    return ToxicityClassifier(network_bc, thresholds)


def calibrate(scored: DataFrame) -> DataFrame:
    """Return the score ``threshold`` per ``lang`` that misclassifies the fewest ``toxic`` labels.

    Languages with few labels stay near the default. Ties go to the higher threshold.
    """
    bin_expr = f"int(score * {_SCORE_STEPS}) AS step"
    histogram = summarize(
        scored.where("lang IS NOT NULL"), ["lang", "toxic", bin_expr], n="count(*)"
    )
    candidates = histogram.selectExpr(
        "*", f"explode(sequence(1, {_SCORE_STEPS - 1})) AS cut"
    )
    errors = summarize(
        candidates,
        ["lang", f"cut / {_SCORE_STEPS} AS threshold"],
        errors="sum(if((step >= cut) = (toxic = 1), 0, n))",
    )
    cost_expr = f"errors + {_PRIOR_STRENGTH} * abs(threshold - {DEFAULT_THRESHOLD})"
    return summarize(
        errors,
        ["lang"],
        threshold=f"min_by(threshold, struct({cost_expr}, -threshold))",
    )


def _word_ids(words: RaggedArray) -> RaggedArray:
    return words.with_values(
        (words.values % np.uint64(NUM_WORD_IDS - 1)).astype(np.int32) + 1
    )


def _build_examples(
    docs: DataFrame, labels: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Encode labelled texts as word ids and deduplicate per label, keeping the lowest ``doc_id``."""

    def encode_examples(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            words = hash_normalized_words(batch["text"])
            shingle_sets = build_shingle_sets(words, _SHINGLE_WORDS)
            min_hashes = [
                int(shingles[:1].view(np.int64).sum()) for shingles in shingle_sets
            ]
            ids = _word_ids(words).to_bytes()
            yield batch["doc_id"], batch["lang"], batch[
                "toxic"
            ], min_hashes, words.lengths, ids

    valid_labels = labels.selectExpr("doc_id", "try_cast(toxic AS INT) AS toxic").where(
        "toxic IN (0, 1)"
    )
    doc_labels = materialize_fn(summarize(valid_labels, ["doc_id"], toxic="max(toxic)"))
    texts = deduplicate_by_id(docs.select("doc_id", "lang", "text"))
    labelled = union_all(
        semi_join_ids(texts, doc_labels.where(f"toxic = {n}")).withColumn(
            "toxic", lit(n)
        )
        for n in (0, 1)
    )
    schema = (
        "doc_id long, lang string, toxic int, family long, n_words long, words binary"
    )
    encoded = materialize_fn(map_batches(labelled, encode_examples, schema))
    canonical_ids = summarize(
        encoded, ["sha2(words, 256) AS digest", "toxic"], doc_id="min(doc_id)"
    )
    deduplicated = semi_join_ids(encoded, canonical_ids)
    return anti_join_ids(
        deduplicated, _find_near_duplicates(deduplicated, materialize_fn)
    )


def _find_near_duplicates(
    examples: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return the ids of near duplicates of the first example with the same label and ``family``.

    ``family`` is the text's smallest shingle hash (MinHash). Near duplicates usually share it, but
    unrelated texts can too.
    """

    def compare_examples(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "words"):
            candidate_sets, canonical_sets = _shingles(batch["words"]), _shingles(
                batch["original"]
            )
            overlap = np.array(
                [
                    len(np.intersect1d(a, b, True))
                    for a, b in zip(candidate_sets, canonical_sets)
                ]
            )
            is_duplicate = 100 * overlap >= _COPY_PERCENT * (
                candidate_sets.lengths + canonical_sets.lengths - overlap
            )
            yield [batch["doc_id"].to_numpy()[is_duplicate]]

    bucketed = examples.selectExpr("xxhash64(family, toxic) AS kin", "doc_id", "words")
    candidate_buckets = summarize(
        bucketed, ["kin"], doc_id="min(doc_id)", size="count(*)"
    ).where("size > 1")
    canonical_docs = materialize_fn(
        semi_join_ids(bucketed, candidate_buckets).toDF("kin", "first_id", "original")
    )
    pairs = join_by_id(bucketed, canonical_docs, "kin").where("doc_id != first_id")
    return map_batches(pairs, compare_examples, "doc_id long")


def _shingles(packed_ids: pa.Array) -> RaggedArray:
    ids = RaggedArray.from_bytes(packed_ids.to_pylist(), np.int32)
    return build_shingle_sets(
        ids.with_values(ids.values.astype(np.uint64)), _SHINGLE_WORDS
    )


def _count_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Count the non-toxic and toxic examples that contain each word id."""

    def extract_word_label_keys(batches: Batches) -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(batches, "words"):
            words = distinct(
                RaggedArray.from_bytes(batch["words"].to_pylist(), np.int32)
            )
            yield 2 * words.values + np.repeat(batch["toxic"].to_numpy(), words.lengths)

    counts = count_keys(examples.select("words", "toxic"), extract_word_label_keys)
    return counts_to_array(counts, 2 * NUM_WORD_IDS).astype(np.float32).reshape(-1, 2)


def _sample_examples(
    examples: DataFrame, max_rows: int, max_words: int
) -> tuple[RaggedArray, np.ndarray]:
    hashed = examples.selectExpr(
        "doc_id", "toxic", "n_words", "xxhash64(doc_id) AS lot"
    )
    non_toxic, toxic = (
        hashed.where(f"toxic = {n}").orderBy("lot").limit(max_rows) for n in (0, 1)
    )
    sampled = non_toxic.union(toxic).selectExpr(
        "doc_id",
        """sum(n_words) OVER (PARTITION BY toxic ORDER BY lot)
           - first(n_words) OVER (PARTITION BY toxic ORDER BY lot) AS words_so_far""",
    )
    table = semi_join_ids(
        examples, sampled.where(col("words_so_far") <= max_words)
    ).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    words = (table["words"][row].as_buffer() for row in order.tolist())
    return RaggedArray.from_bytes(words, np.int32), table["toxic"].to_numpy()[order]


def _leave_one_out_log_odds(
    words: np.ndarray,
    toxic: np.ndarray | int,
    doc_freqs: np.ndarray,
    positive_rate: float,
) -> np.ndarray:
    """Return word log-odds excluding the example's own counts, as if it were unseen text."""
    adjusted_freqs = doc_freqs[words]
    adjusted_freqs[np.arange(len(words)), toxic] -= 1
    return compute_word_log_odds(adjusted_freqs, positive_rate)


def _compute_example_scores(
    examples: DataFrame,
    network: Broadcast[TextCnn],
    doc_freqs: Broadcast[np.ndarray],
    positive_rate: float,
) -> DataFrame:
    def score_examples(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "words"):
            texts = RaggedArray.from_bytes(batch["words"].to_pylist(), np.int32)
            toxic = np.repeat(batch["toxic"].to_numpy(), texts.lengths)
            log_odds = _leave_one_out_log_odds(
                texts.values, toxic, doc_freqs.value, positive_rate
            )
            yield batch["lang"], batch["toxic"], network.value.scores(texts, log_odds)

    return map_batches(examples, score_examples, "lang string, toxic int, score double")
