"""SQL helpers for identifier quoting, name splitting and content hashing."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def name_part(name: str, index: int) -> str:
    """Split a name on ``/`` and return the part at a zero-based index, or null if out of range."""
    return f"get(split({name}, '/'), {index:d})"


def content_hash(values: Iterable[str]) -> str:
    """Compute the lowercase hex SHA-256 of the values, cast to strings and joined with ``||``.

    Nulls are treated as empty strings.
    """
    string_exprs = ", ".join(f"coalesce(string({value}), '')" for value in values)
    return f"sha2(concat_ws('||', {string_exprs}), 256)"
