"""Reference SQL of the deterministic jobs, written for DuckDB.

Each ``<job>.sql`` states what the job of the same name returns, over the input
tables registered as views under their table names (``topic_users``, ...). The
tests run both and compare; the SQL is an independent statement of the result,
not a second implementation the jobs use.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
