"""Reference implementations of the queries in DuckDB SQL, for documentation and testing.

``sql/<name>.sql`` defines one result and favours readability over scalability. It reads the raw
tables and any other definitions listed in its ``-- uses:`` line.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def _read_sql(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the SQL of a statement's transitive dependencies by name, in topological order."""
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            dependencies |= _resolve_dependencies(_read_sql(name)) | {
                name: _read_sql(name)
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's dependencies as CTEs so that it requires only the raw tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_query_sql(name: str) -> str:
    """Return a query's SQL with its dependencies inlined, to run against the raw tables."""
    return inline_dependencies(_read_sql(name))
