"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each statement is stored in an ``sql`` directory next to the job's code and favors clarity over
scalability. Tests compare the Spark jobs' output against them. A ``-- uses: a, b`` line declares
dependencies on other files, whose results the statement reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    dependencies = []
    for line in _USES_PATTERN.findall(_load_statements()[name]):
        for dependency in line.split(", "):
            dependencies += _resolve_dependencies(dependency)
    return list(dict.fromkeys([*dependencies, name]))


def get_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_load_statements())


def build_query(name: str) -> str:
    """Build a self-contained query over the raw tables from ``<name>.sql`` and its dependencies."""
    ctes = [
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
