"""Independent reference implementations of the queries in plain DuckDB SQL.

The statements live in each package's ``sql`` directory and are written for clarity rather than scale.
A statement declares its dependencies in a comment line such as ``-- uses: clean_customers``.
"""

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_statement_names() -> list[str]:
    return list(_load_sql_files())


def _resolve_dependencies(sql: str) -> Iterator[str]:
    """Yield the names of a statement's transitive dependencies, each after its own dependencies."""
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            yield from _resolve_dependencies(_load_sql_files()[name])
            yield name


def inline_dependencies(sql: str) -> str:
    """Return a single statement over the input tables, with all dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined."""
    return inline_dependencies(_load_sql_files()[name])
