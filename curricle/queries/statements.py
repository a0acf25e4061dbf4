"""Build DuckDB statements over the eight landed tables from this package's `.sql` files.

A file can reference any other file as a table, using its name without the extension.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _read_sql_files()


def build_statement(name: str) -> str:
    """Build the named query, including its transitive dependencies as CTEs in topological order."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql_files()[current]
        )
        dependencies[current] = sorted(_read_sql_files().keys() & referenced_tables)
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        )
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_read_sql_files()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
