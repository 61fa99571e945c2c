"""Tests for deterministic, reversible, format-preserving pseudonymization. All PII is synthetic."""

import itertools
import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import col, lit

from farehouse.llm.pseudonyms import feistel, pseudonymize
from farehouse.llm.tables import read_corpus_table
from tests.comparing import get_executed_plan, rows
from tests.llm.corpus import make_documents, table

SECRET = "made up for the test"

VALID_PII = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "phone": ["+1 (136) 555-7479", "136.555.7479", "+11365557479", "+49 30 901820"],
    "social_security": ["078-05-1120", "899-99-9999", "665-01-0001"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
    "ip_address": ["192.0.2.255", "0.0.0.0"],
    "email": ["Ann.Lee_78@mail3.example.com"],
    "hex_secret": [
        "9233A8ECF7C5B09FE5949719B6B82BC439E9329B",
        "b44e15e09fd311c3cf3163b66d5a9875",
    ],
}
INVALID_PII = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-05-1120",
    "078-00-1120",
    "2023-02-29",
]
INVALID_PII += [
    "1899-12-31",
    "13/01/2024",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "x4111111111111111",
]
INVALID_PII += ["version 4.0", "12345", "a@b", "1" * 40, "٤١١١١١١١١١١١١١١١"]


def pseudonymize_texts(spark, texts, secret=SECRET, restore=False):
    result_df = pseudonymize(make_documents(spark, texts), secret, restore=restore)
    return [text for _, text in rows(result_df, "doc_id", "text")]


@pytest.fixture(scope="module")
def pseudonym(spark):
    values = sum(VALID_PII.values(), [])
    return dict(zip(values, pseudonymize_texts(spark, values)))


def test_feistel_network_is_invertible_permutation_of_domain(spark):
    domain = [
        list(digits) for digits in itertools.product(range(7), range(10), range(3))
    ]
    digits_df = table(spark, "old array<int>", [(d,) for d in domain])
    bases = lit([7, 10, 3])
    encrypted_col = feistel(col("old"), bases, lit(SECRET))
    actual = rows(
        digits_df.select(
            "old",
            encrypted_col,
            feistel(encrypted_col, bases, lit(SECRET), inverse=True),
        )
    )
    assert (
        sorted(encrypted for _, encrypted, _ in actual)
        == domain
        == [decrypted for *_, decrypted in actual]
    )
    assert sum(original == encrypted for original, encrypted, _ in actual) < 6


def test_pseudonyms_differ_from_originals_and_preserve_format_and_validity(
    spark, pseudonym
):
    assert all(original != replacement for original, replacement in pseudonym.items())
    second_pass_df = pseudonymize(make_documents(spark, pseudonym.values()), SECRET)
    expected_types = [
        [pii_type] for pii_type, values in VALID_PII.items() for _ in values
    ]
    assert [
        pii_types for _, pii_types in rows(second_pass_df, "doc_id", "replaced")
    ] == expected_types
    for pii_type in ("card", "iban", "phone", "social_security", "date"):
        for original in VALID_PII[pii_type]:
            assert re.sub(r"\d", "9", original) == re.sub(
                r"\d", "9", pseudonym[original]
            )
    digits = [int(d) for d in pseudonym["4111111111111111"]]
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])
    ) % 10 == 0
    iban = pseudonym["DE89370400440532013000"]
    assert int(iban[4:] + "1314" + iban[2:4]) % 97 == 1
    assert IPv4Address(pseudonym["192.0.2.255"])
    email_pattern = r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}_\d\d@mail3\.example\.com"
    assert re.fullmatch(email_pattern, pseudonym[VALID_PII["email"][0]])


def test_pseudonym_is_consistent_across_input_formats(pseudonym):
    def get_distinct_digits(pii_type, count):
        return {
            re.sub(r"\D", "", pseudonym[value])[-10:]
            for value in VALID_PII[pii_type][:count]
        }

    assert (
        len(get_distinct_digits("card", 2)) == len(get_distinct_digits("phone", 3)) == 1
    )
    dates_with_formats = zip(VALID_PII["date"], ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"])
    assert (
        len(
            {
                datetime.strptime(pseudonym[value], fmt)
                for value, fmt in dates_with_formats
            }
        )
        == 1
    )


def test_pseudonyms_are_consistent_across_documents_and_differ_by_secret(
    spark, pseudonym
):
    def make_sentences(transform):
        pairs = itertools.pairwise(map(transform, pseudonym))
        return [f"({first}), “{second}”. End {first}." for first, second in pairs]

    assert pseudonymize_texts(spark, make_sentences(str)) == make_sentences(
        pseudonym.get
    )
    assert not set(pseudonymize_texts(spark, pseudonym, "another")) & set(
        pseudonym.values()
    )


def test_restores_original_texts_with_same_secret(spark, sample_dir):
    rng = random.Random(1)
    texts = [
        text
        for (text,) in rows(read_corpus_table(spark, sample_dir, "documents"), "text")
    ]
    texts += [
        f"{date(1900, 1, 1) + timedelta(rng.randrange(73049))}T08:00"
        for _ in range(100)
    ]
    texts += [
        f"{rng.randrange(1000):03}-{rng.randrange(100):02}-0042" for _ in range(100)
    ]
    texts += [" and ".join(values) for values in VALID_PII.values()]
    pseudonymized = pseudonymize_texts(spark, texts)
    assert (
        sum(
            original != replacement
            for original, replacement in zip(texts, pseudonymized)
        )
        > 190
    )
    assert pseudonymize_texts(spark, pseudonymized, restore=True) == texts


def test_invalid_pii_is_left_unchanged(spark):
    assert pseudonymize_texts(spark, INVALID_PII) == INVALID_PII


def test_handles_edge_case_rows_without_shuffle_or_python_udf(spark, pseudonym):
    card = "4111111111111111"
    padding = "a.b-" * 300_000 + "7" * 100_000
    values = [(None, None, 1), (1, "", 1), *[(2, f"{padding} {card} {card}", 1)] * 2]
    result_df = pseudonymize(
        table(spark, "doc_id long, text string, replaced int", values), SECRET
    )
    expected_long_row = (
        2,
        f"{padding} {pseudonym[card]} {pseudonym[card]}",
        ["card", "card"],
    )
    assert rows(result_df) == [
        (None, None, []),
        (1, "", []),
        expected_long_row,
        expected_long_row,
    ]
    assert not re.search("Exchange|Python", get_executed_plan(result_df))
    assert pseudonymize_texts(spark, []) == []
