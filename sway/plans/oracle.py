"""Reference SQL of the deterministic jobs, for checking them with another engine.

Each ``sql/<job>.sql`` file states what the job of the same name returns,
written for DuckDB over views named like the export tables (``reviews``,
``reviewers``, ``influence_lines``, ...).  The SQL is deliberately written in
a different form from the Spark plans (correlated subqueries, direct period
joins), so agreement between the two is evidence about the semantics, not
about a shared implementation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """Text of ``sql/<job>.sql``."""
    return (SQL_DIR / f"{job}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
