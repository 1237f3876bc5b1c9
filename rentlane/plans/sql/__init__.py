"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` computes the same rows as the job of that name over the
same tables registered as views under their table names. Tests run both
and compare the rows as multisets.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
