"""Reference SQL implementations of the tables and reports, used by tests to verify the jobs.

Each package keeps these statements in its ``sql`` directory. They are written for DuckDB in a UTC
session, with the sources as views and the default settings. A statement can select from another
by its file name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def prepend_dependency_ctes(sql: str) -> str:
    """Return ``sql`` with its transitive dependencies prepended as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_REFERENCE.findall(query):
            if name in statement_files() and name not in ctes:
                body = statement_files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_dependencies(sql)
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"


def build_statement(name: str) -> str:
    """Load the named statement with its dependencies, ready to run against the source views."""
    return prepend_dependency_ctes(statement_files()[name].read_text(encoding="utf-8"))
