"""Prefilter candidate passage pairs by word overlap, with no false negatives.

If a window contains ``k`` of a passage's ``n`` words, it contains ``m`` of the ``n - k + m`` rarest.
Only those words and exact phrases are looked up, so frequent words add almost no cost.

Words are encoded as small positive integer ids; 0 means the word is in no query passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farehouse.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from farehouse.llm.latent import PASSAGE_WORDS

# Window bounds relative to a passage's first word. Each word maps to one bit of a 64-bit mask.
WORDS_BEFORE = PASSAGE_WORDS // 2
WORDS_ONWARD = PASSAGE_WORDS * 3 // 2
WINDOW = WORDS_BEFORE + WORDS_ONWARD

_PAIR_BATCH_SIZE = 512

# (query passage id, word ids, maximum end offset from a passage's start)
Phrase = tuple[int, np.ndarray, int]


@dataclass(frozen=True)
class Prefilter:
    """Index of query passages by their rarest words and by phrases that flag a candidate match.

    Attributes:
        sought: One row of word ids per query passage, padded with -1.
        hits: Minimum number of rare-word matches a window needs, per query passage.
        by_rare_word: Inverted index from a word to the passages that have it among their rarest.
        anchors: Position of the rarest word in each phrase.
        by_anchor: Inverted index from a word to the phrases in which it is the rarest.
    """

    sought: np.ndarray
    hits: np.ndarray
    by_rare_word: RaggedArray
    phrases: RaggedArray
    phrase_owners: np.ndarray
    reaches: np.ndarray
    anchors: np.ndarray
    by_anchor: RaggedArray

    @classmethod
    def of(
        cls,
        passages: RaggedArray,
        min_overlaps: np.ndarray,
        phrases: Sequence[Phrase],
        rarity: np.ndarray,
    ) -> Prefilter:
        """Build a prefilter for each passage's minimum word overlap. ``rarity`` only affects speed."""
        queries = np.full((len(passages), PASSAGE_WORDS), -1, np.int32)
        min_hits = []
        rare_words = []
        for row, words, min_overlap in zip(queries, passages, min_overlaps.tolist()):
            row[: len(words)] = words
            min_hits.append(min(min_overlap, min_overlap // 6 + 2))
            by_rarity = words[np.argsort(-rarity[words])]
            rare_words.append(
                np.unique(by_rarity[: len(words) - min_overlap + min_hits[-1]])
            )
        phrase_words = RaggedArray.of([words for _, words, _ in phrases], np.int32)
        anchors = np.array([rarity[words].argmax() for words in phrase_words], np.int64)
        anchor_words = phrase_words.values[phrase_words.offsets[:-1] + anchors]
        return cls(
            sought=queries,
            hits=np.array(min_hits),
            by_rare_word=_build_inverted_index(
                RaggedArray.of(rare_words, np.int32), len(rarity)
            ),
            phrases=phrase_words,
            phrase_owners=np.array([query_id for query_id, _, _ in phrases], np.int64),
            reaches=np.array([max_end for _, _, max_end in phrases], np.int64),
            anchors=anchors,
            by_anchor=_build_inverted_index(
                RaggedArray(anchor_words, np.arange(len(anchor_words) + 1)), len(rarity)
            ),
        )

    def marks(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a boolean candidate mask indexed by start position and query passage.

        An entry is true wherever enough matching words or a matching phrase are in range.
        ``starts`` must be ascending, and ``text`` must contain a full window around each start.
        """
        offset = starts[0] - WORDS_BEFORE
        text = text[offset : starts[-1] + self.reaches.max(initial=WORDS_ONWARD)]
        is_candidate = np.tile(self.hits <= 0, (len(starts), 1))
        for query_ids, min_starts, max_starts in (
            self._near_rare_words(text),
            self._near_phrases(text),
        ):
            first_rows = np.searchsorted(starts, offset + min_starts)
            counts = np.maximum(
                np.searchsorted(starts, offset + max_starts, "right") - first_rows, 0
            )
            is_candidate[
                concat_ranges(first_rows, counts), np.repeat(query_ids, counts)
            ] = True
        return is_candidate

    def common_words(
        self, text: np.ndarray, starts: np.ndarray, query_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest common subsequence length for each window and its query passage."""
        windows = sliding_window_view(text, WINDOW)
        lengths = np.empty(len(starts), np.int64)
        for batch_start in range(0, len(starts), _PAIR_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PAIR_BATCH_SIZE)
            is_equal = (
                self.sought[query_ids[batch], :, None]
                == windows[starts[batch] - WORDS_BEFORE, None]
            )
            match_masks = (
                np.packbits(is_equal, bitorder="little")
                .view("<u8")
                .reshape(len(is_equal), -1)
            )
            state = ~np.zeros(len(match_masks), np.uint64)
            for mask in match_masks.T:
                matched = state & mask
                state = state + matched | state - matched
            lengths[batch] = np.bitwise_count(~state)
        return lengths

    def _near_rare_words(
        self, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids with the first and last start whose window has enough rare-word hits."""
        positions, query_ids = _look_up(self.by_rare_word, text)
        stride = len(text) + WINDOW
        keys = np.sort(query_ids * stride + positions)
        query_ids, positions = np.divmod(keys, stride)
        last_hits = np.arange(len(keys)) + np.maximum(self.hits[query_ids] - 1, 0)
        spans = keys.take(last_hits, mode="clip") - keys
        in_window = np.flatnonzero((last_hits < len(keys)) & (spans < WINDOW))
        positions = positions[in_window]
        return (
            query_ids[in_window],
            positions + spans[in_window] + 1 - WORDS_ONWARD,
            positions + WORDS_BEFORE,
        )

    def _near_phrases(
        self, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids with the first and last start that has one of their phrases in range."""
        positions, phrase_ids = _look_up(self.by_anchor, text)
        positions = positions - self.anchors[phrase_ids]
        lengths = self.phrases.lengths[phrase_ids]
        expected_words = self.phrases.values[
            concat_ranges(self.phrases.offsets[phrase_ids], lengths)
        ]
        cum_mismatches = lengths_to_offsets(
            text.take(concat_ranges(positions, lengths), mode="clip") != expected_words
        )
        is_match = np.diff(cum_mismatches[lengths_to_offsets(lengths)]) == 0
        positions = positions[is_match]
        phrase_ids = phrase_ids[is_match]
        min_starts = positions + lengths[is_match] - self.reaches[phrase_ids]
        return self.phrase_owners[phrase_ids], min_starts, positions + WORDS_BEFORE


def _build_inverted_index(word_lists: RaggedArray, vocab_size: int) -> RaggedArray:
    """Map each word id to the indices of the lists that contain it."""
    counts = np.bincount(word_lists.values, minlength=vocab_size)
    return RaggedArray(
        word_lists.owners[np.argsort(word_lists.values)], lengths_to_offsets(counts)
    )


def _look_up(index: RaggedArray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word of ``text`` and return parallel arrays of positions and index postings."""
    counts = index.lengths.take(text)
    positions = np.flatnonzero(counts > 0)
    posting_indices = concat_ranges(index.offsets[text[positions]], counts[positions])
    return np.repeat(positions, counts[positions]), index.values[posting_indices]
