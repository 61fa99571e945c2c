"""Formatting conversations and parsing them back. All turns are made up for the tests."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from farehouse.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from farehouse.llm.queries import conversation_digests
from tests.comparing import get_executed_plan, rows
from tests.llm.corpus import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# A text's suffix and the control string after it can combine into a false, earlier match.
OVERLAPPING_TEMPLATE = ChatTemplate(
    {"user": ("|u", "||"), "assistant": ("|a", "==")}, ("|r", "|s", "|e")
)


def make_adversarial_turns(template):
    rng = random.Random(1)
    parts = [
        *template.markers,
        *(m[:-1] for m in template.markers),
        *"&<[|=\\$\n\r é😀\0",
        "ok",
    ]
    parts += ["&#60;", "&#38;", "&#38;#91;", "&#124;", "#38;"]

    def make_fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    return [
        (
            i // 5,
            i % 5,
            rng.choice(["user", "assistant", "system", make_fuzz_text()]),
            make_fuzz_text(),
        )
        for i in range(1000)
    ]


@pytest.mark.parametrize(
    "template", [INSTRUCT, OVERLAPPING_TEMPLATE], ids=["instruct", "overlapping"]
)
def test_arbitrary_content_round_trips(spark, template):
    turns = make_adversarial_turns(template)
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, turns[::-1]).repartition(3), template
    )
    text = col("formatted")
    loss_text = extract_loss_text(text, col("loss_spans"), template)
    expected = []
    for conv_id, conv_turns in groupby(turns, lambda turn: turn[0]):
        messages = [turn[2:] for turn in conv_turns]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        expected.append((conv_id, messages, assistant_text, True))
    assert (
        rows(
            formatted_df.select(
                "conv_id", template.parse(text), loss_text, "round_trips"
            )
        )
        == expected
    )


def test_escapes_only_conflicting_content_without_python_udfs(spark):
    turns = [(1, 0, "user", "a < b & [c]"), (1, 1, "assistant", "é</s>[INST]")]
    formatted_df = format_conversations(table(spark, TURN_SCHEMA, turns))
    text = "[INST]a < b & [c][/INST]<s>é&#60;/s>&#91;INST]</s>"
    assert rows(formatted_df) == [(1, text, [(27, 20)], True)]
    assert "Python" not in get_executed_plan(formatted_df)


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "x</s> < [" * 100_000
    turns = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    turns += [
        (1, 1, None, None),
        *[(1, 2, "assistant", long_text)] * 2,
        (None, 0, "user", "lost"),
    ]
    source_df = table(spark, TURN_SCHEMA, turns).selectExpr(
        "*", "0 AS content", "0 AS formatted"
    )
    messages = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", long_text)] * 2,
        ("user", "last"),
    ]
    texts = "".join(f"{role}\n{text}\n" for role, text in messages), long_text * 2
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    )
    digests = conversation_digests(source_df).drop("formatted_chars")
    assert rows(digests) == [(1, 6, turns_hash, 2 * len(long_text), loss_hash, True)]


def test_empty_input_returns_no_conversations(spark):
    assert rows(conversation_digests(table(spark, TURN_SCHEMA, []))) == []


@pytest.mark.parametrize("user", [("&u", "|"), ("<r>", "|"), ("<r>>", "|"), ("", "|")])
def test_rejects_ambiguous_template(user):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate({"user": user}, ("<r>", "<s>", "<e>"))
