"""DuckDB statements that state what some jobs return, for checking them independently.

Each statement runs over the feed tables registered as views under their
table names and returns the same columns as the job of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text stored beside the jobs as `<name>.sql`."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all stored statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
