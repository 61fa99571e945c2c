"""SQL expressions over ``year`` and ``month``, which identify the month of a row's source file."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

Month = tuple[int, int]

# Human-readable YYYYMM: March 2024 is 202403.
PERIOD = "(year * 100 + month)"

# For month arithmetic: consecutive months differ by one, including across year boundaries.
MONTH_INDEX = "(year * 12L + month)"

# A single bigint that sorts like (year, month). Spark can use hash aggregation on a bigint,
# whereas min() over a struct would force a sort-based aggregation.
PACKED_MONTH = "(shiftleft(bigint(year), 32) + (month + 2147483648L))"


def unpack_month(packed: str) -> list[str]:
    """Return expressions that extract ``year`` and ``month`` from a ``PACKED_MONTH`` value."""
    return [
        f"int(shiftright({packed}, 32)) AS year",
        f"int(({packed} & 4294967295L) - 2147483648L) AS month",
    ]


def in_months(months: Iterable[Month]) -> str:
    """Build a predicate that matches the given months and supports partition pruning."""
    months_by_year = defaultdict(list)
    for year, month in sorted(months):
        months_by_year[year].append(f"{month:d}")
    predicates = [
        f"year = {year:d} AND month IN ({', '.join(values)})"
        for year, values in months_by_year.items()
    ]
    return f"({' OR '.join(predicates) or 'false'})"
