"""DuckDB reference queries for validating job results against a second engine.

Each job's query is stored in ``<job name>.sql`` next to its module. Queries may reference the shared definitions
in ``views``, which are prepended as CTEs. They omit columns that vary between runs, such as output paths,
and return timezone-naive UTC timestamps.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).with_name("views")


def _collect_view_dependencies(
    query: str, view_definitions: dict[str, str]
) -> dict[str, str]:
    """Recursively add the views referenced by ``query`` to ``view_definitions``, dependencies first."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        path = _VIEWS_DIR / f"{name}.sql"
        if name not in view_definitions and path.exists():
            definition = path.read_text(encoding="utf-8")
            _collect_view_dependencies(definition, view_definitions)[name] = definition
    return view_definitions


def sql_path(job: Callable) -> Path:
    """Return the path to a job's reference query. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def build_job_sql(job: Callable) -> str:
    """Build a job's reference query with its CTEs. Input tables must be registered as views of the same name."""
    query = sql_path(job).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{definition})"
        for name, definition in _collect_view_dependencies(query, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query
