"""Keyed, format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes format validation is encoded as an array of mixed-radix digits, permuted by
a keyed Feistel network, and decoded back into its original format. The mapping is deterministic
across documents, collision-free and reversible with the secret, and every pseudonym is itself a
valid value. The implementation uses only built-in Spark functions and needs no lookup table or
shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_to_date,
    upper,
    when,
    xxhash64,
    zip_with,
)

# Maps (digits, bases) to permuted digits in the same bases.
Permutation = Callable[[Column, Column], Column]

_FEISTEL_ROUNDS = 8

# The years 1900 to 2099 contain exactly 17 * 4,297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_BASES = (17, 4297)
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}


@dataclass(frozen=True)
class PiiFormat:
    """Detection and pseudonymization rules for one type of PII.

    Attributes:
        pattern: Regular expression that matches candidate values.
        pseudonym: Returns a candidate's replacement, or null if it fails validation.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


def feistel(
    digits: Column, bases: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed Feistel permutation to a digit array, keeping digit ``i`` below ``bases[i]``.

    The two halves are the even and odd indices. Each round adds a pseudorandom function of the
    key and one half to the other half, modulo its bases.
    """
    rounds, sign = (
        (range(_FEISTEL_ROUNDS)[::-1], -1) if inverse else (range(_FEISTEL_ROUNDS), 1)
    )

    def apply_round(state: Column, round_num: Column, moduli: Column) -> Column:
        other_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
        seed = sha2(concat_ws("|", key, round_num, other_half.cast("string"), key), 256)

        def shift_digit(round_seed: Column, digit: Column, index: Column) -> Column:
            shift = pmod(xxhash64(round_seed, index), moduli[index]).cast("int")
            shifted = pmod(digit + sign * shift, moduli[index])
            return when((index + round_num) % 2 == 0, shifted).otherwise(digit)

        return _let(
            seed, lambda s: transform(state, lambda d, index: shift_digit(s, d, index))
        )

    initial_state = digits.cast("array<int>")
    return _let(
        bases,
        lambda b: aggregate(
            lit(list(rounds)), initial_state, lambda acc, n: apply_round(acc, n, b)
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _permute_chars(
    text: Column, alphabets: tuple[str, ...], permute: Permutation
) -> Column:
    """Permute characters within their alphabets, preserving case and all other characters."""

    def get_alphabet(char: Column) -> Column:
        alphabet_array = lit(list(alphabets))
        return get(F.filter(alphabet_array, lambda a: a.contains(lower(char))), 0)

    def substitute_chars(chars: Column) -> Column:
        digits = transform(chars, lambda c: position(lower(c), get_alphabet(c)) - 1)
        bases = transform(chars, lambda c: length(get_alphabet(c)))

        def decode_digit(char: Column, digit: Column) -> Column:
            new_char = get_alphabet(char).substr(digit + 1, lit(1))
            return when(char == lower(char), new_char).otherwise(upper(new_char))

        return zip_with(chars, permute(digits, bases), decode_digit)

    pattern = f"(?i)[{''.join(alphabets)}]"
    return _replace_matches(
        text, pattern, _let(regexp_extract_all(text, lit(pattern), 0), substitute_chars)
    )


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(parts, "")


def _permute_middle_group(
    value: Column, pattern: str, alphabets: tuple[str, ...], permute: Permutation
) -> Column:
    """Permute the characters in the second of the pattern's three capture groups."""
    prefix, middle, suffix = (
        regexp_extract(value, pattern, group) for group in (1, 2, 3)
    )
    return concat(prefix, _permute_chars(middle, alphabets, permute), suffix)


def _with_luhn_digit(payload: Column) -> Column:
    digits = reverse(regexp_extract_all(payload, lit(r"\d"), 0).cast("array<int>"))
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        digits, lambda d, index: when(index % 2 == 0, doubled[d]).otherwise(d)
    )
    return concat(payload, pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), 10))


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a card number, keeping the leading network digit and recomputing the Luhn digit."""
    payload = left(value, length(value) - 1)
    permuted = _permute_middle_group(payload, "(.)(.*)()", (string.digits,), permute)
    return when(_with_luhn_digit(payload) == value, _let(permuted, _with_luhn_digit))


def _with_iban_digits(value: Column) -> Column:
    country = left(value, lit(2))
    account = substr(value, lit(5))
    chars = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    char_values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        char_values,
        lit(0),
        lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return concat(country, lpad(98 - remainder, 2, "0"), account)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IBAN, keeping the country code and letters and recomputing the check digits."""
    permuted = _permute_middle_group(value, "(....)(.*)()", (string.digits,), permute)
    return when(_with_iban_digits(value) == value, _let(permuted, _with_iban_digits))


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, preserving its country code.

    If no separator follows the country code, it is taken to be all but the last ten digits.
    """
    return _permute_middle_group(
        value, r"(\+\d{1,3}(?=\D)|\+\d+(?=\d{10})|)(.*)()", (string.digits,), permute
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a valid SSN: no all-zero part, and an area number below 900 other than 666."""
    area, group, serial = (split(value, "-").cast("array<int>")[n] for n in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, _let(permute(digits, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a valid IPv4 address: four octets up to 255, without leading zeros."""
    octets = split(value, r"\.").cast("array<int>")
    permuted = array_join(permute(octets, lit([256] * 4)).cast("array<string>"), ".")
    return when((array_max(octets) < 256) & ~value.rlike(r"\b0\d"), permuted)


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a date from 1900 to 2099, using the same mapping for every date format."""
    high_base, low_base = _DAY_BASES

    def apply_date_format(convert: Callable[[str], Column]) -> Column:
        cases = (
            when(value.contains(sep), convert(fmt))
            for sep, fmt in _DATE_FORMATS.items()
        )
        return coalesce(*cases)

    def permute_day(day_offset: Column) -> Column:
        digits = permute(
            array(floor(day_offset / low_base), day_offset % low_base),
            lit([high_base, low_base]),
        )
        new_date = _let(
            digits, lambda d: date_add(lit(_FIRST_DAY), d[0] * low_base + d[1])
        )
        timestamp = new_date.cast("timestamp_ntz")
        formatted = _let(
            timestamp, lambda ts: apply_date_format(lambda fmt: date_format(ts, fmt))
        )
        return when(day_offset.between(0, high_base * low_base - 1), formatted)

    parsed = apply_date_format(lambda fmt: try_to_date(value, fmt))
    return _let(datediff(parsed, lit(_FIRST_DAY)), permute_day)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an email's local part, mapping letters to letters and digits to digits."""
    return _permute_middle_group(
        value, "()(.*)(@.*)", (string.ascii_lowercase, string.digits), permute
    )


def _pseudonymize_hex_secret(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a long hex string, such as an access token, if it has both letters and digits."""
    has_digits_and_letters = value.rlike(r"\d") & value.rlike(r"\D")
    return when(
        has_digits_and_letters,
        _permute_chars(value, ("abcdef", string.digits), permute),
    )


_STANDALONE_PATTERN = r"(?<!\d[.-])(?:{})(?![.-]\d)".format

PII_FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+-]{0,63}+@[A-Za-z\d-]{1,63}(?:\.[A-Za-z\d-]{1,63}){1,8}",
        _pseudonymize_email,
    ),
    PiiFormat("hex_secret", r"\p{XDigit}{32,128}", _pseudonymize_hex_secret),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _STANDALONE_PATTERN(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
        _pseudonymize_card,
    ),
    PiiFormat(
        "social_security", _STANDALONE_PATTERN(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn
    ),
    PiiFormat(
        "date",
        _STANDALONE_PATTERN(r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "ip_address",
        _STANDALONE_PATTERN(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "phone",
        _STANDALONE_PATTERN(
            r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|\+\d{11,15}|\+\d{1,3}[ -]\d(?:[ -]?\d){6,11}"
        ),
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: tuple[PiiFormat, ...] = PII_FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize valid PII values in ``text``, or recover the originals if ``restore`` is set.

    Adds or overwrites the ``replaced`` column, which lists the format of each replaced value in
    order. Overlaps resolve to the leftmost match, then to the first format. Candidates that fail
    validation, such as numbers with a wrong check digit, are left unchanged. Null text stays null,
    with no replacements. All rows, including duplicates, and all other columns are preserved.

    The secret appears as a literal in the query plan, so treat Spark logs as equally sensitive.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    pii_pattern = (
        rf"(?<!\w)(?:{'|'.join(fmt.pattern for fmt in formats)})(?![^\WT]|T(?!\d\d:))"
    )

    def pseudonymize_candidate(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            key = lit(f"{secret}|{fmt.name}")
            replacement = fmt.pseudonym(
                value, lambda digits, bases: feistel(digits, bases, key, restore)
            )
            result = struct(
                value.alias("old"),
                replacement.alias("new"),
                lit(fmt.name).alias("kind"),
            )
            return when(value.rlike(f"^(?:{fmt.pattern})$"), result)

        return coalesce(*map(try_format, formats))

    def apply_replacements(matches: Column) -> Column:
        valid_matches = F.filter(matches, lambda value: value.new.isNotNull())
        substituted = _replace_matches(
            text, pii_pattern, transform(matches, lambda v: coalesce(v.new, v.old))
        )
        new_text = when(size(valid_matches) > 0, substituted).otherwise(text)
        return struct(new_text.alias("text"), valid_matches["kind"].alias("kinds"))

    text = col("text")
    candidates = regexp_extract_all(coalesce(text, lit("")), lit(pii_pattern), 0)
    result_df = docs.withColumn(
        "replaced",
        _let(transform(candidates, pseudonymize_candidate), apply_replacements),
    )
    return result_df.withColumns(
        {"text": col("replaced.text"), "replaced": col("replaced.kinds")}
    )
