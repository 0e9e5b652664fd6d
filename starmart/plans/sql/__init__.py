"""DuckDB reference statements, one file per query, over the source tables.

Each file states what the query of the same name returns, read against the
source tables registered as views under their names. The tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def read(name: str) -> str:
    """The reference statement for query ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
