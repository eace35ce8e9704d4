"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is a DuckDB query over the stored tables, registered
as views under their table names.  The tests run every file and compare its rows
with the job's DataFrame.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
