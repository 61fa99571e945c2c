"""SQL expressions for rounding, monetary amounts and integer codes."""

from __future__ import annotations

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Larger amounts are treated as corrupt when converting to integer cents.
MAX_AMOUNT = "1e12"


def is_finite(value: str) -> str:
    """Test that the value is neither NaN nor infinite. Null input yields null."""
    return f"abs({value}) < double('Infinity')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return f"if({is_finite(value)}, {value}, NULL)"


def finite_sum(value: str) -> str:
    """Sum the finite values in a group, returning 0 if there are none."""
    return f"coalesce(sum({finite_or_null(value)}), 0D)"


def round2(value: str) -> str:
    """Round a double exactly as ``round(value, 2)`` does, at a fraction of the cost.

    ``round`` uses the decimal string representation, so 1.005 rounds to 1.01. That only matters
    near a tie or for very large values; otherwise plain arithmetic gives the same double.
    Adding zero normalizes -0.0 to 0.0, matching ``round``.
    """
    scaled = f"({value}) * 100"
    use_fast_path = f"abs({scaled} - rint({scaled})) < 0.499D AND abs({value}) < 1e9"
    return f"if({use_fast_path}, rint({scaled}) / 100 + 0D, round({value}, 2))"


def to_cents(amount: str) -> str:
    """Convert an amount to integer cents; null if null, NaN or over ``MAX_AMOUNT`` in magnitude."""
    return (
        f"if(abs({amount}) <= {MAX_AMOUNT}, bigint(rint({round2(amount)} * 100)), NULL)"
    )


def fits_int(value: str) -> str:
    """Build a 32-bit integer range check that supports Parquet predicate pushdown."""
    return f"{value} >= {INT_MIN} AND {value} <= {INT_MAX}"


def parse_code(text: str) -> str:
    """Parse a 32-bit integer, allowing a sign and surrounding whitespace; null if invalid."""
    return rf"try_cast(regexp_extract({text}, r'\A\s*([+-]?[0-9]+)\s*\z', 1) AS INT)"
