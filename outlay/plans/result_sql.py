"""DuckDB statements stating what some analyses return, used to test them.

Each statement reads views named after the tables (``proposals``, ``ledger``,
...) and returns the same columns as the analysis of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
