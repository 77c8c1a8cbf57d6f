"""Reference implementations of the exact queries in DuckDB SQL.

Each is stored in a ``.sql`` file next to its query. They favour clear correctness over performance:
tests compare the Spark jobs against them, and they never run in production.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have an SQL definition."""
    return list(_SQL_FILES)


def load_query_sql(name: str) -> str:
    """Load a query's SQL, recursively replacing each ``${query}`` with that query's SQL."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {query: load_query_sql(query) for query in template.get_identifiers()}
    )
