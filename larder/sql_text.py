"""Reference SQL for the queries, in DuckDB's dialect.

Each query's SQL is stored next to its module, in a file named after the function. The library
never runs this SQL: it documents the queries, and the tests compare results against it. A
``-- with: a, b`` directive includes the statements in ``a.sql`` and ``b.sql`` as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_WITH_LINE = re.compile(r"^-- with: (.+)$", re.MULTILINE)


def equivalent_sql(query: Callable) -> str | None:
    """Return standalone SQL equivalent to ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _build_standalone_sql(path) if path.exists() else None


def _build_standalone_sql(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    cte_names = [
        name.strip() for line in _WITH_LINE.findall(sql) for name in line.split(",")
    ]
    if not cte_names:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{_build_standalone_sql(_find_sql_file(name))})"
        for name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def _find_sql_file(name: str) -> Path:
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return path
