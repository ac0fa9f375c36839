"""Reference SQL definitions of job outputs, for validating them against a second engine.

Each package's ``sql`` directory holds one DuckDB query per result, written against views over the
Parquet feeds. A query references other results by file name and declares these dependencies in a
comment starting with ``-- uses:``. Only the tests run these queries.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

DEFINITION_NAMES = frozenset(_SQL_FILES)


def get_definition_query(name: str) -> str:
    """Return a self-contained query for the named result."""
    return with_definitions(f"SELECT * FROM {name}", name)


def with_definitions(query: str, *names: str) -> str:
    """Prepend the named definitions and their transitive dependencies to a query as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_definition(name: str) -> None:
        if name not in sql_by_name:
            sql = _SQL_FILES[name].read_text(encoding="utf-8")
            for dependency in " ".join(
                re.findall(r"^-- uses:(.*)", sql, re.MULTILINE)
            ).split():
                add_definition(dependency)
            sql_by_name[name] = sql

    for name in names:
        add_definition(name)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in sql_by_name.items())
    return f"WITH {ctes}\n{query}"
