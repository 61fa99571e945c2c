"""Tests that the encoder minimizes tokenizer calls and its fast paths preserve token IDs."""

import json
import random
import string
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farehouse.llm import tokens
from tests.llm.test_packing import get_tokenizer_path

# These words and all garbled text below are synthetic test data.
WORDS = ["".join(letters) for letters in product("aerstéßя", repeat=4)]


@pytest.fixture
def definition():
    return Path(get_tokenizer_path()).read_text("utf-8")


@pytest.fixture
def asked(monkeypatch):
    """Record every string passed to ``Tokenizer.encode_batch_fast``."""
    recorded_inputs = []
    original_encode = Tokenizer.encode_batch_fast

    def encode_spy(tokenizer, batch, **kwargs):
        recorded_inputs.extend(batch)
        return original_encode(tokenizer, batch, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    return recorded_inputs


def assert_ids_match_tokenizer(definition, *batches):
    encoder = tokens.Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for texts in batches:
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert encoded.values.dtype == tokens.TOKEN_DTYPE
        for text, ids in zip(texts, encoded, strict=True):
            assert (
                ids.tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            ), text


def test_tokenizes_each_word_once_regardless_of_case_and_trailing_punctuation(
    definition, asked
):
    encoder = tokens.Encoder(definition)
    encoder.encode(pa.array(['Well, "yes" indeed?!']))
    asked.clear()
    encoder.encode(
        pa.array([f"{word} {word.title()}," for word in WORDS if word[0] != "ß"])
    )
    encoder.encode(pa.array([f"{word}?!" for word in WORDS]))
    assert sorted(" ".join(asked).split()) == sorted(WORDS)


def test_batches_uncached_words_into_few_tokenizer_inputs(definition, asked):
    assert_ids_match_tokenizer(definition, WORDS)
    assert len(asked) < len(WORDS) / 50


def test_fast_path_preserves_ids_for_unicode_letters_and_symbols(definition):
    chars = map(chr, [*range(0x600), *range(0x1E00, 0x2200), *range(0x2C60, 0x2C80)])
    assert_ids_match_tokenizer(
        definition, [f"{c} a{c} {c}A, {c}{c}. a{c}'s a.{c}" for c in chars]
    )


def test_preserves_ids_for_contractions_and_special_tokens(definition):
    rng = random.Random(3)
    fragments = [
        *string.punctuation,
        *"aSTdéİΣẞ7中\u0301\u0338\xa0\n",
        *" " * 12,
        "'s",
        "'LL",
        "Word",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    assert_ids_match_tokenizer(definition, [], [None], [""], [" "], texts[:1500], texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0]["pattern"].update(
            Regex=r"\S+"
        ),
        lambda config: config["added_tokens"][0].update(content="Cat"),
        lambda config: config["model"].update(
            merges=[],
            vocab={t: n for t, n in config["model"]["vocab"].items() if t != "t</w>"},
        ),
    ],
    ids=["cased", "split_at_spaces", "added_word", "unknown_last_letter"],
)
def test_ids_match_tokenizer_with_custom_config(definition, change):
    config = json.loads(definition)
    change(config)
    assert_ids_match_tokenizer(json.dumps(config), ["Cat, cat CAT. Cats sat there!"])


def test_handles_word_hash_collisions(definition, monkeypatch):
    monkeypatch.setattr(
        tokens, "hash_spans", lambda _, starts, __: np.zeros(len(starts), "u8")
    )
    assert_ids_match_tokenizer(definition, WORDS[:5], WORDS[:40], WORDS[60::-1])
