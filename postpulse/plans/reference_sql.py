"""Reference SQL for DuckDB: what several jobs return, stated independently.

Each ``sql/<query>.sql`` file reads the tables as DuckDB views named after
them (``post_messages``, ``archived_posts``, ``accounts``, ...) and returns
the same columns as the job of that name.  The range-join queries are
written as literal range joins, independent of the window rewrite the jobs
use.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    """Every reference SQL query by name."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
