"""Reference SQL for jobs whose result plain SQL can state, one file per job in ``sql/``.

Each file is written for an SQL engine with the input tables registered as
views under their own names (DuckDB dialect).  The test suite compares every
job with its file; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
