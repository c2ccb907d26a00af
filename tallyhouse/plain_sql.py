"""Single-node reference implementations of the queries in plain SQL (DuckDB dialect).

Each ``sql/<name>.sql`` file sits next to the query's code and contains one SELECT over the tables. A
``-- uses: a, b`` line declares dependencies that it can reference by name, and an ``{a}`` placeholder
inlines a statement so it can run on different inputs. No job runs these statements; the tests
validate the Spark results against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies prepended as CTEs."""
    ctes = [f"{dep} AS (\n{_render_sql(dep)})" for dep in _resolve_dependencies(name)]
    body = f"SELECT * FROM (\n{_render_sql(name)})"
    return "WITH " + ",\n".join(ctes) + f"\n{body}" if ctes else body


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    lines = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _read_sql(name).splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = [dep.strip() for line in lines for dep in line.split(",")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def _render_sql(name: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: _render_sql(match[1]), _read_sql(name)
    )


@cache
def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
