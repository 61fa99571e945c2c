"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Split documents and items into overlapping passages, weighted by corpus-wide TF-IDF.
2. Build a latent space from a randomized SVD of the item passages and all corpus passages.
3. Project each corpus passage into that space and compare it to item passages by cosine similarity.
   A paraphrase can have any cosine, so a passage is also a candidate if enough of an item's words
   or its answer appear nearby. Recall therefore does not depend on the latent space.
4. Verify each candidate by the longest common subsequence of words around it. A lower overlap is
   accepted if the item's answer is also present, and an exact 13-word match is always accepted.

Document texts are only scanned, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from farehouse.llm.arrays import RaggedArray
from farehouse.llm.frames import (
    select_non_null_texts,
    with_position,
    anti_join_ids,
    workspace,
)
from farehouse.llm.latent import (
    PACKED_ROWS_SCHEMA,
    PASSAGE_WORDS,
    NUM_TERMS,
    Passages,
    packed_rows,
    right_singular_vectors,
    sum_rows,
    term_ids,
)
from farehouse.llm.screening import WINDOW, WORDS_BEFORE, WORDS_ONWARD, Prefilter
from farehouse.llm.tasks import (
    Batches,
    Columns,
    count_keys,
    counts_to_array,
    map_batches,
)
from farehouse.llm.words import hash_normalized_words, rebatch_by_bytes
from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import union_all
from farehouse.sources.scratch import materialize

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
)
_SUFFIX_WORDS = 5
# Passages overlap by more than this, so every n-gram of this length fits within one passage.
_EXACT_MATCH_WORDS = 13
_PASSAGE_BATCH_SIZE = 512

# An answer is rare enough to look up if its words co-occur by chance in under 1 in 1,000 passages.
_RARE_ANSWER_THRESHOLD = np.log(1000)


@dataclass(frozen=True)
class RetrievalConfig:
    """Leak detection thresholds and search limits.

    Attributes:
        rank: Number of dimensions in the latent space.
        min_cosine: Cosine similarity at which a document passage becomes a candidate for an item
            passage. Pairs below it go through a lexical prefilter that has no false negatives.
        min_overlap: Fraction of the item passage's words that must appear nearby, in order.
        min_overlap_with_answer: Fraction required when the item's answer is also present.
        block_bytes: Approximate size of the blocks in which items are collected and searched for.
            Each block has its own latent space and corpus scan.
    """

    rank: int = 128
    min_cosine: float = 0.3
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    block_bytes: int = 2**19


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Find the benchmark items that have leaked into each document.

    Returns one row per ``doc_id`` and ``item_id``, with ``cosine``, ``overlap`` and ``has_answer``.

    Items have ``item_id``, ``text`` and optionally ``answer``. If the answer is missing, the item's
    last words are used instead, as in a completion task. Matching ignores case and punctuation. In
    both inputs, rows with a null id or no words never match, and results for rows that share an id
    are merged. Other columns are ignored. If either input is empty, the result is empty.
    """
    spark = docs.sparkSession
    texts = select_non_null_texts(docs)
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "string(NULL)"
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "text", f"{answer_expr} AS answer"
    )
    size_expr = "octet_length(concat_ws(' ', text, answer)) + 64"
    with workspace() as checkpoint:
        valid_items = items.dropna(subset=["item_id", "text"]).distinct()
        positioned = with_position(valid_items, items.columns, checkpoint, size_expr)
        items = checkpoint(
            positioned.withColumn("block", floor(col("position") / config.block_bytes))
        )
        corpus = _Corpus.of(texts)
        leak_dfs = [spark.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
        for (block,) in items.select("block").distinct().collect():
            block_items = (
                items.where(col("block") == block).toArrow().sort_by("position")
            )
            leak_dfs += map(
                checkpoint, _search_block(texts, block_items, corpus, config)
            )
        max_exprs = {
            name: f"max({name})" for name in ("cosine", "overlap", "has_answer")
        }
        return materialize(
            summarize(union_all(leak_dfs), ["doc_id", "item_id"], **max_exprs)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a leaked benchmark item, preserving all columns."""
    return anti_join_ids(docs, find_leaks(docs, benchmark, config))


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-vector method of Hyyrö (2004)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    state = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := state & match_masks.get(word, 0):
            state = (state + matched | state - matched) & full_mask
    return len(left) - state.bit_count()


@dataclass(frozen=True)
class _Corpus:
    """Corpus texts with their total passage count and each term's passage-level IDF."""

    texts: DataFrame
    passages: int
    idf: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> _Corpus:
        def extract_passage_terms(batches: Batches) -> Iterator[np.ndarray]:
            """Yield each passage's distinct terms, plus term 0 once per passage as a counter."""
            for batch in rebatch_by_bytes(batches):
                terms = Passages.of(hash_normalized_words(batch["text"])).terms
                yield np.pad(terms[terms > 0], (0, len(terms)))

        passage_counts = counts_to_array(
            count_keys(texts.select("text"), extract_passage_terms), NUM_TERMS
        )
        idf = (
            np.log((passage_counts[0] + 1) / (passage_counts + 1), dtype=np.float32) + 1
        )
        idf[0] = 0
        return cls(texts.select("text"), int(passage_counts[0]), idf)


@dataclass(frozen=True)
class _LatentIndex:
    """Latent semantic index for one block of benchmark items.

    Only terms that occur in the items can increase similarity, so the SVD uses only those columns.

    Attributes:
        columns: Column index of each term, or 0 for terms that are not in the items.
        basis: Each column's latent vector multiplied by its weight.
        probes: Latent vector of each item passage, scaled so that its dot product with a projected
            unit vector estimates their cosine similarity.
        least_words: Minimum number of words that a leak shares with each item passage.
    """

    item_ids: list[int]
    words: RaggedArray
    answers: list[bytes]
    passages: Passages
    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray
    probes: np.ndarray
    screen: Prefilter
    least_words: np.ndarray

    def candidates(
        self, words: RaggedArray, min_cosine: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, passage start, probe index, cosine) for each candidate leak."""
        passages = Passages.of(words)
        encoded = words.with_values(self.columns.take(term_ids(words).values))
        text, text_offsets = encoded.spaced(WINDOW, 0)
        for batch_start in range(0, len(passages.terms), _PASSAGE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            text_indices = passages.owners[batch_slice]
            starts = passages.starts[batch_slice]
            terms = passages.terms[batch_slice].astype(np.intp)
            positions = text_offsets[text_indices] + starts
            norms = np.linalg.norm(self.idf.take(terms), axis=1, keepdims=True)
            cosines = (
                sum_rows(self.basis, self.columns.take(terms)) / norms
            ) @ self.probes.T
            hits = np.flatnonzero(
                (cosines >= min_cosine) | self.screen.marks(text, positions)
            )
            row, probe = np.divmod(hits, len(self.probes))
            has_min_words = (
                self.screen.common_words(text, positions[row], probe)
                >= self.least_words[probe]
            )
            result_columns = text_indices[row], starts[row], probe, cosines[row, probe]
            yield from zip(
                *(column[has_min_words].tolist() for column in result_columns)
            )

    def verify(
        self, text: np.ndarray, start: int, probe: int
    ) -> tuple[int, float, bool, bool]:
        """Return (item id, overlap, has answer, has exact match) for the text around ``start``."""
        item_idx = self.passages.owners[probe]
        item_start = self.passages.starts[probe]
        passage = self.words[item_idx][item_start : item_start + PASSAGE_WORDS]
        window_start = max(start - WORDS_BEFORE, 0)
        window = text[window_start : start + WORDS_ONWARD]
        overlap = lcs_length(passage.tolist(), window.tolist()) / len(passage)
        answer_window = text[
            window_start : start
            + _max_answer_offset(len(self.words[item_idx]) - item_start)
        ]
        has_exact_match = any(
            ngram.tobytes() in window.tobytes() for ngram in _iter_ngrams(passage)
        )
        return (
            self.item_ids[item_idx],
            overlap,
            self.answers[item_idx] in answer_window.tobytes(),
            has_exact_match,
        )


def _iter_ngrams(passage: np.ndarray) -> Iterator[np.ndarray]:
    return (
        passage[end - _EXACT_MATCH_WORDS : end]
        for end in range(_EXACT_MATCH_WORDS, len(passage) + 1)
    )


def _max_answer_offset(remaining_words: int) -> int:
    """Return how far past a passage's start an answer may end, given the item's remaining words."""
    return 2 * (remaining_words + PASSAGE_WORDS)


def _search_block(
    texts: DataFrame, items: pa.Table, corpus: _Corpus, config: RetrievalConfig
) -> Iterator[DataFrame]:
    """Yield the verified matches for a block of items, or nothing if the block has no words."""
    words = hash_normalized_words(items["text"].combine_chunks())
    if not len(words.values):
        return
    index = texts.sparkSession.sparkContext.broadcast(
        _build_index(items, words, corpus, config)
    )
    yield _retrieve_and_verify(texts, index, config)
    index.unpersist()


def _build_index(
    items: pa.Table, words: RaggedArray, corpus: _Corpus, config: RetrievalConfig
) -> _LatentIndex:
    passages, idf = Passages.of(words), corpus.idf
    vocab = np.union1d(passages.terms, [0])
    columns = np.zeros(NUM_TERMS, np.int32)
    columns[vocab] = np.arange(len(vocab))
    item_texts = corpus.texts.sparkSession.createDataFrame(
        items.select(["text"])
    ).coalesce(1)
    sources = (item_texts, len(passages.terms)), (corpus.texts, corpus.passages)
    vectors = _compute_latent_vectors(sources, idf, columns, idf[vocab], config.rank)
    basis = idf[vocab, None] * vectors
    latent = sum_rows(basis, columns[passages.terms])
    norms = np.linalg.norm(idf[passages.terms], axis=1, keepdims=True)
    probes = (
        latent * norms / np.maximum(np.square(latent).sum(axis=1, keepdims=True), 1e-12)
    )
    answer_words = hash_normalized_words(items["answer"].combine_chunks())
    answers = RaggedArray.of(
        [a if len(a) else w[-_SUFFIX_WORDS:] for a, w in zip(answer_words, words)], "u8"
    )
    encoded = (
        hashes.with_values(columns[term_ids(hashes).values])
        for hashes in (words, answers)
    )
    prefilter, min_words = _build_prefilter(
        *encoded, passages, np.maximum(idf[vocab] - 1, 0), config
    )
    item_ids = items["item_id"].to_pylist()
    answer_bytes = answers.to_bytes()
    return _LatentIndex(
        item_ids,
        words,
        answer_bytes,
        passages,
        idf,
        columns,
        basis,
        probes,
        prefilter,
        min_words,
    )


def _build_prefilter(
    words: RaggedArray,
    answers: RaggedArray,
    passages: Passages,
    rarity: np.ndarray,
    config: RetrievalConfig,
) -> tuple[Prefilter, np.ndarray]:
    """Return a prefilter with no false negatives and each passage's minimum shared word count.

    Rare answers are looked up as phrases. Common answers use the lower overlap threshold instead.
    """
    lower_threshold = min(config.min_overlap, config.min_overlap_with_answer)
    passage_words, thresholds, phrases = [], [], []
    for probe, (item_idx, start) in enumerate(zip(passages.owners, passages.starts)):
        passage_words.append(words[item_idx][start : start + PASSAGE_WORDS])
        phrases += [
            (probe, ngram, WORDS_ONWARD) for ngram in _iter_ngrams(passage_words[-1])
        ]
        is_rare = rarity[answers[item_idx]].sum() >= _RARE_ANSWER_THRESHOLD
        thresholds.append(config.min_overlap if is_rare else lower_threshold)
        if is_rare:
            phrases.append(
                (
                    probe,
                    answers[item_idx],
                    _max_answer_offset(len(words[item_idx]) - start),
                )
            )
    queries = RaggedArray.of(passage_words, np.int32)
    required_words, min_words = (
        np.ceil(queries.lengths * t - 1e-9).astype(int)
        for t in (thresholds, lower_threshold)
    )
    return Prefilter.of(queries, required_words, phrases, rarity), np.minimum(
        min_words, _EXACT_MATCH_WORDS
    )


def _compute_latent_vectors(
    sources: Sequence[tuple[DataFrame, int]],
    idf: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    rank: int,
) -> np.ndarray:
    """Compute the right singular vectors of the L2-normalized TF-IDF rows.

    Each source is a (texts, passage count) pair, and all sources have equal total weight.
    """
    lookups = sources[0][0].sparkSession.sparkContext.broadcast((idf, columns))

    def build_matrix_rows(batches: Batches) -> Iterator[Columns]:
        idf_by_term, column_by_term = lookups.value
        for batch in rebatch_by_bytes(batches):
            passages = Passages.of(hash_normalized_words(batch["text"]))
            terms = passages.terms.astype(np.intp)
            norms = np.linalg.norm(idf_by_term.take(terms), axis=1)
            scales = batch["weight"].to_numpy()[passages.owners] / norms
            yield packed_rows(column_by_term.take(terms), scales)

    weighted_dfs = (
        df.select("text", lit(max(n, 1) ** -0.5).alias("weight")) for df, n in sources
    )
    with workspace() as checkpoint:
        rows = checkpoint(
            map_batches(union_all(weighted_dfs), build_matrix_rows, PACKED_ROWS_SCHEMA)
        )
        lookups.unpersist()
        return right_singular_vectors(rows, weights, rank)


def _retrieve_and_verify(
    texts: DataFrame, index: Broadcast[_LatentIndex], config: RetrievalConfig
) -> DataFrame:
    thresholds = {False: config.min_overlap, True: config.min_overlap_with_answer}

    def retrieve_items(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            words = hash_normalized_words(batch["text"])
            doc_ids = batch["doc_id"].to_pylist()
            leaks = []
            for doc_idx, start, probe, cosine in index.value.candidates(
                words, config.min_cosine
            ):
                item_id, overlap, has_answer, has_exact_match = index.value.verify(
                    words[doc_idx], start, probe
                )
                if has_exact_match or overlap >= thresholds[has_answer]:
                    leaks.append(
                        (doc_ids[doc_idx], item_id, min(cosine, 1), overlap, has_answer)
                    )
            if leaks:
                yield list(zip(*leaks))

    return map_batches(texts, retrieve_items, _LEAKS_SCHEMA)
