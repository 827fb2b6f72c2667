"""Load the DuckDB SQL that defines a query's expected result."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def with_shared_ctes(statement: str) -> str:
    """Wrap ``statement`` so the common table expressions in ``terms.sql`` are in scope."""
    shared_ctes = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{statement}\n)"


def read_query_sql(query: Callable) -> str:
    """Read the ``.sql`` file named after ``query`` from its module's directory."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8")


def expected_sql(query: Callable) -> str:
    """Return a snapshot query's SQL from :func:`read_query_sql`, with the shared CTEs in scope."""
    return with_shared_ctes(read_query_sql(query))
