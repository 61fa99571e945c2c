"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from tokenizers import Tokenizer, pre_tokenizers

from farehouse.llm.arrays import (
    RaggedArray,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
)

TOKEN_DTYPE = np.dtype("<u4")

_OFFSET_DTYPE = np.dtype(np.int32)
_REMEMBERED_BYTES = 48 * 2**20
_ENCODE_BATCH_SIZE = 2048
_WORDS_PER_LINE = 128
_MAX_HASH_PROBES = 8
_PROBE_TEXT = " It's 42,\tcafe\u0301 \u0301!\n\nA  b "

# Normalization and pre-tokenization that CLIP-style tokenizers apply before BPE merges.
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_PIECE},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"
_SPECIAL_START = "<"
_CLOSING_MARKS = string.punctuation.replace(_SPECIAL_START, "")
# Latin, Greek and Cyrillic lie below this code point. No two of their letters compose under NFC.
_ALPHABETS_END = 0x530


class Encoder:
    """Encodes texts as token ids without adding special tokens. Null texts produce no tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Words are
    then encoded once and cached, which is several times faster. With a CLIP-style tokenizer, most
    cache misses use the ``_PlainWordEncoder`` fast path, which produces the same ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._is_like_clip = _is_like_clip(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._drops_white_space:
            return self._directly(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = _take(self._word_ids(words.dictionary), words.indices.to_numpy())
        return RaggedArray(
            ids.values.astype(TOKEN_DTYPE), ids.offsets[word_lists.offsets.to_numpy()]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        text_ids = self._directly([_PROBE_TEXT])
        per_word_ids = self._directly(_PROBE_TEXT.split())
        return np.array_equal(text_ids.values, per_word_ids.values)

    @cached_property
    def _plain(self) -> _PlainWordEncoder | None:
        return _PlainWordEncoder(self._tokenizer) if self._is_like_clip else None

    @cached_property
    def _memory(self) -> _WordCache:
        max_id = max(self._tokenizer.get_vocab().values(), default=0)
        return _WordCache(np.min_scalar_type(max_id), _REMEMBERED_BYTES)

    def _word_ids(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word in an array of distinct words."""
        if self._plain is None:
            return self._memory.ids(self._entries(words))
        parts = self._plain.halves(words).dictionary_encode()
        entries = self._entries(parts.dictionary)[parts.indices.to_numpy()]
        ids = self._memory.ids(entries.reshape(2, -1).T.ravel())
        return RaggedArray(ids.values, ids.offsets[::2])

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each distinct word, encoding and caching any misses."""
        self._memory.forget_if_full()
        entries = self._memory.find(words)

        def encode_and_cache(
            indices: np.ndarray, encode: Callable[[list[str]], RaggedArray]
        ) -> None:
            for batch_indices in _chunks(indices, _ENCODE_BATCH_SIZE):
                batch = words.take(batch_indices)
                entries[batch_indices] = self._memory.add(
                    batch, encode(batch.to_numpy(False).tolist())
                )

        if self._plain is not None:
            misses = np.flatnonzero(entries < 0)
            encode_and_cache(
                misses[self._plain.are_letters(words.take(misses)).to_numpy(False)],
                self._plain.encode,
            )
        encode_and_cache(np.flatnonzero(entries < 0), self._directly)
        return entries

    def _directly(self, strings: list[str]) -> RaggedArray:
        return _encode(self._tokenizer, strings)


class _PlainWordEncoder:
    """CLIP-style tokenizer fast path for alphabetic words with optional trailing punctuation.

    The tokenizer lowercases letters and merges them separately from punctuation, so "Word," and
    "word" share that work. Normalization and regex splitting leave lowercase letters unchanged and
    cost more than the BPE merges, so these words go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        letters = list(filter(str.isalpha, map(chr, range(_ALPHABETS_END))))
        alphabet = "".join(
            letter
            for letter, lower in zip(letters, pc.utf8_lower(letters).to_pylist())
            if tokenizer.normalizer.normalize_str(letter + lower) == 2 * lower
            and len(tokenizer.pre_tokenizer.pre_tokenize_str("a" + lower)) == 1
        )
        self._pattern = f"^[{alphabet}]+$"
        self._merger = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
        self._merger.pre_tokenizer = pre_tokenizers.Sequence(steps)
        vocabulary = self._merger.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(_WORD_END)]
        ] = True

    def are_letters(self, words: pa.Array) -> pa.Array:
        return pc.match_substring_regex(words, self._pattern)

    def halves(self, words: pa.Array) -> pa.Array:
        """Split each word into a stem and a suffix, and return all stems followed by all suffixes.

        A plain word splits into its lowercased letters and trailing punctuation; any other word
        into an empty stem and itself. A word's ids are its stem's ids followed by its suffix's.
        """
        stems = pc.ascii_rtrim(words, _CLOSING_MARKS)
        stems = pc.if_else(self.are_letters(stems), stems, "")
        word_bytes = _strings_to_bytes(words)
        stem_sizes = pc.binary_length(stems).to_numpy()
        suffixes = _gather_spans(
            word_bytes.values,
            word_bytes.offsets[:-1] + stem_sizes,
            word_bytes.lengths - stem_sizes,
        )
        return pa.concat_arrays([pc.utf8_lower(stems), _bytes_to_strings(suffixes)])

    def encode(self, words: list[str]) -> RaggedArray:
        """Encode lowercase alphabetic words as joined lines, then split at end-of-word tokens."""
        lines = [" ".join(chunk) for chunk in _chunks(words, _WORDS_PER_LINE)]
        ids = _encode(self._merger, lines).values
        return RaggedArray(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))


class _WordCache:
    """Caches token ids by word in about ``capacity`` bytes, with no per-word Python objects.

    Uses a hash table with bounded linear probing, so lookup time does not grow with the cache.
    Hits are verified by string comparison. A word that gets no free slot misses on later lookups
    and is simply encoded again.
    """

    def __init__(self, id_dtype: DTypeLike, capacity: int) -> None:
        self._id_type, self._capacity = id_dtype, capacity
        self._slots = np.empty(
            capacity // 4 // _OFFSET_DTYPE.itemsize + _MAX_HASH_PROBES, _OFFSET_DTYPE
        )
        self._forget()

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the entry index of each word, or -1 for a cache miss."""
        cached_words = _bytes_to_strings(self._words.view())
        home_slots = self._homes(_strings_to_bytes(words))
        entries = np.full(len(words), -1)
        pending = np.arange(len(words))
        for probe in range(_MAX_HASH_PROBES):
            candidates = self._slots[home_slots[pending] + probe]
            pending = pending[candidates >= 0]
            candidates = candidates[candidates >= 0]
            is_match = pc.equal(
                cached_words.take(candidates), words.take(pending)
            ).to_numpy(False)
            entries[pending[is_match]] = candidates[is_match]
            pending = pending[~is_match]
        return entries

    def add(self, words: pa.Array, ids: RaggedArray) -> np.ndarray:
        """Cache the words with their token ids and return their entry indices."""
        word_bytes = _strings_to_bytes(words)
        entries = len(self._words.view()) + np.arange(len(words))
        self._words.extend(word_bytes)
        self._ids.extend(ids.with_values(ids.values.astype(self._id_type)))
        slots, pending = self._homes(word_bytes), entries
        for _ in range(_MAX_HASH_PROBES):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            slots = slots[collided] + 1
            pending = pending[collided]
        return entries

    def ids(self, entries: np.ndarray) -> RaggedArray:
        return _take(self._ids.view(), entries)

    def forget_if_full(self) -> None:
        if self._slots.nbytes + self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()

    def _forget(self) -> None:
        self._slots.fill(-1)
        self._words, self._ids = _RaggedBuffer(np.uint8), _RaggedBuffer(self._id_type)

    def _homes(self, word_bytes: RaggedArray) -> np.ndarray:
        # Pad by one byte so that a trailing empty word has a valid start offset.
        data = word_bytes.values.tobytes() + b" "
        hashes = hash_spans(data, word_bytes.offsets[:-1], word_bytes.lengths)
        return (hashes % (len(self._slots) - _MAX_HASH_PROBES + 1)).astype(np.int64)


class _RaggedBuffer:
    """A ragged array that grows in place, avoiding the full copy NumPy and Arrow make on append."""

    def __init__(self, dtype: DTypeLike) -> None:
        self._dtype = dtype
        self._values = bytearray()
        self._offsets = bytearray(_OFFSET_DTYPE.itemsize)

    @property
    def nbytes(self) -> int:
        return len(self._values) + len(self._offsets)

    def view(self) -> RaggedArray:
        """Return a zero-copy view. The buffer cannot be extended while a view is alive."""
        values = np.frombuffer(self._values, self._dtype)
        return RaggedArray(values, np.frombuffer(self._offsets, _OFFSET_DTYPE))

    def extend(self, lists: RaggedArray) -> None:
        ends = lists.offsets[1:] + len(self.view().values)
        self._offsets += ends.astype(_OFFSET_DTYPE).tobytes()
        self._values += lists.values.tobytes()


def _is_like_clip(config: dict) -> bool:
    """Return whether the tokenizer config meets all assumptions of ``_PlainWordEncoder``."""
    model = config["model"]
    word_end_tokens = (byte + _WORD_END for byte in pre_tokenizers.ByteLevel.alphabet())
    return (
        (config.get("normalizer") or {}).get("normalizers") == _CLIP_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == _CLIP_PRE_TOKENIZERS
        and all(
            t["content"].startswith(_SPECIAL_START)
            for t in config.get("added_tokens", [])
        )
        and model.get("end_of_word_suffix") == _WORD_END
        and not model.get("continuing_subword_prefix")
        and not model.get("ignore_merges")
        and all(token in model["vocab"] for token in word_end_tokens)
    )


def _encode(tokenizer: Tokenizer, strings: list[str]) -> RaggedArray:
    ids = []
    for batch in _chunks(strings, _ENCODE_BATCH_SIZE):
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ids += [encoding.ids for encoding in encodings]
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
        lengths_to_offsets(list(map(len, ids))),
    )


def _chunks(items: list | np.ndarray, size: int) -> Iterator:
    return (items[start : start + size] for start in range(0, len(items), size))


def _take(lists: RaggedArray, indices: np.ndarray) -> RaggedArray:
    starts = lists.offsets[indices]
    return _gather_spans(lists.values, starts, lists.offsets[1:][indices] - starts)


def _gather_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    return RaggedArray(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _strings_to_bytes(words: pa.Array) -> RaggedArray:
    _, offset_buffer, data = words.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        _OFFSET_DTYPE,
        len(words) + 1,
        words.offset * _OFFSET_DTYPE.itemsize,
    )
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def _bytes_to_strings(word_bytes: RaggedArray) -> pa.Array:
    offsets = pa.py_buffer(word_bytes.offsets.astype(_OFFSET_DTYPE, copy=False))
    return pa.StringArray.from_buffers(
        len(word_bytes), offsets, pa.py_buffer(word_bytes.values)
    )
