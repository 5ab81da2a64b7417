"""Reference SQL implementations of the named queries.

Each query's SQL is in ``sql/<name>.sql`` next to its module. It is written for DuckDB and favours simplicity over
scalability, so that tests can compare the Spark job's output with an independent result.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_TABLES_PATH = Path(__file__).parent / "operators" / "sql" / "shared_tables.sql"


def crosscheck_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a named query, or ``None`` if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_tables(sql_path.read_text("utf-8")) if sql_path.exists() else None
    )


def with_shared_tables(statement: str) -> str:
    """Prepend the shared table definitions, such as ``accepted``, to a SQL statement."""
    return f"{SHARED_TABLES_PATH.read_text('utf-8')}SELECT * FROM (\n{statement})"
