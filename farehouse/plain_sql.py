"""Reference implementations of each query in plain SQL for DuckDB.

The statements live in ``sql/`` directories next to the code they describe, and tests check that
the two agree. ``NAME.sql`` defines a query's full result. ``NAME.partial.sql`` covers only the
deterministic columns, excluding values such as surrogate keys and load timestamps.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent

# CTEs that statements can reference by name. Each may depend on those listed before it.
_SHARED_CTES = (
    "judged_rows",
    "keyed_rows",
    "measured_rows",
    "silver_trips",
    "fact_trips",
    "zone_rows",
    "payment_rows",
    "trip_type_rows",
    "dim_zone",
    "dim_payment",
    "dim_type",
)


def load_statements(root: Path = _PACKAGE_DIR, partial: bool = False) -> dict[str, str]:
    """Load and render the full (or partial) statements under ``root``, keyed by query name."""
    sql_paths = sorted(root.glob("*/sql/*.sql"))
    selected_paths = [
        path for path in sql_paths if path.name.endswith(".partial.sql") == partial
    ]
    return {
        path.name.split(".")[0]: render_statement(path.read_text())
        for path in selected_paths
    }


def render_statement(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on.

    ``$outlier_chain`` expands to the steps that filter outliers from a relation named ``batches``.
    """
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"(FROM|JOIN) {name}\b", "\n".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS (\n{_shared(name)})")
    if ctes:
        statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
    return statement.replace("$outlier_chain", _shared("outlier_chain"))


def _shared(name: str) -> str:
    return (_PACKAGE_DIR / "sql" / f"{name}.sql").read_text()
