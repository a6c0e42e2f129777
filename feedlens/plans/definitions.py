"""Reference definitions of the queries in plain DuckDB SQL.

`<query>.sql` is stored next to the query's module and defines its expected result, ignoring scale
and streaming. The tests run both and compare. The files may use the views in `common_views.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_VIEWS_PATH = Path(__file__).with_name("common_views.sql")


def sql_definition(query: Callable) -> str | None:
    """Return the query as one SQL statement over the stored tables, or None if it is not exact."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_common_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_common_views(select_sql: str) -> str:
    return f"{_COMMON_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"
