"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each ``<report>.sql`` file computes the report over the ledger tables
registered as views under their own names, with the same parameters as the
job in :mod:`shopledger.jobs`. Tests compare the Spark reports with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name → SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
