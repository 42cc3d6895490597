"""Reference SQL definitions of the queries, written for DuckDB over the input tables.

Each package keeps its definitions in its `sql` directory. They specify the expected results
without regard to scale, and the tests compare the Spark jobs against them. A file declares its
dependencies after `-- uses:`. An entry `A over B as C` evaluates A with the output of B in place
of the raw export and exposes the result as a CTE named C.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_EXPORT_TABLE = "raw_lines"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_OVER_PATTERN = re.compile(r"(\w+) over (\w+) as (\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _load_sql_files()


def build_definition_sql(name: str, export: str | None = None) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    ctes = {_EXPORT_TABLE: build_definition_sql(export)} if export else {}
    _collect_dependencies(name, ctes)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = _load_sql_files()[name]
    for dependency in (
        entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
    ):
        if over_match := _OVER_PATTERN.fullmatch(dependency):
            ctes[over_match[3]] = build_definition_sql(
                over_match[1], export=over_match[2]
            )
        else:
            _collect_dependencies(dependency, ctes)
    ctes[name] = sql
