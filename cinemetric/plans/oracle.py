"""Reference SQL (DuckDB dialect) that states what each query returns.

Each ``sql/<query>.sql`` file is the body of one query over the raw input
views ``movie_catalog``, ``user_ratings``, ``lookup_replies`` and
``catalog_changes``.  ``sql/loaded_tables.sql`` derives the loaded tables
(movies, genres, movie_genres, ratings and per-movie totals) as common table
expressions; a body starts either with ``SELECT`` or with further
``, name AS (...)`` definitions.  Queries over the refreshed tables have
``sql/changed_catalog.sql`` in front of them.  Rounded means use exact integer arithmetic
on quarter-star sums, so they do not depend on DuckDB's floating rounding.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "loaded_tables"
CHANGED = "changed_catalog"
REFRESHED = ("warehouse_refresh",)


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def query_sql(name: str) -> str:
    """Full SQL text of one query, with the loaded-table definitions in front."""
    body = _read(name).strip().rstrip(";")
    changed = f"{_read(CHANGED).strip()},\n" if name in REFRESHED else ""
    return f"WITH\n{changed}{_read(PREFIX).strip()}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in (PREFIX, CHANGED))


def all_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in available()}
