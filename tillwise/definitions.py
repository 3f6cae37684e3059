"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each ``sql/<name>.sql`` is a straightforward, unoptimized query over views named after the raw
exports. The tests validate the Spark results against these queries. A file can declare
dependencies on other definitions with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _load_sql_definitions() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in _PACKAGE_DIR.glob("*/sql/*.sql")
    }


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_definitions())


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` as a single statement with its transitive dependencies inlined as CTEs."""
    definitions = _load_sql_definitions()

    def resolve_deps(query: str) -> list[str]:
        direct_deps = [
            name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
        ]
        return [
            dep
            for name in direct_deps
            for dep in (*resolve_deps(definitions[name]), name)
        ]

    ctes = [
        f"{name} AS (\n{definitions[name]})"
        for name in dict.fromkeys(resolve_deps(sql))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_definition_sql(name: str) -> str:
    """Return the SQL for the named definition, with its dependencies inlined."""
    return inline_dependencies(_load_sql_definitions()[name])
