"""DuckDB reference SQL that the tests use to compute expected query results.

Each file in ``sql/`` is named after its result. A ``-- uses: a, b as c`` directive makes the
results of other files available to it as CTEs.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(dependency)})"
        for cte_name, dependency in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)})" if ctes else _text(name)


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a SQL file's transitive dependencies in topological order, keyed by CTE name."""
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", _text(name), re.MULTILINE):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            dependencies |= {
                **_resolve_dependencies(dependency),
                alias or dependency: dependency,
            }
    return dependencies


def _text(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
