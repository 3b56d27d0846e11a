"""Independent DuckDB SQL reference implementations that tests compare query results against.

Each package keeps its statements in its ``sql`` folder. A file holds one SELECT and may reference
any other file by name as a table. ``{name}`` inlines that file's SQL instead, so the including
file can redefine the tables it reads. ``{name argument}`` also substitutes the argument for ``$1``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _text(name: str, argument: str = "") -> str:
    sql = _find_sql_files()[name].read_text("utf-8").replace("$1", argument)
    return re.sub(r"\{([a-z_]+) ?([^{}]*)\}", lambda match: _text(*match.groups()), sql)


def _referenced_tables(name: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _text(name))) & names() - {name}
    )


def names() -> set[str]:
    """Return the names of all statements, both queries and shared SQL fragments."""
    return set(_find_sql_files())


def statement(name: str) -> str:
    """Build a self-contained statement over the raw tables, with its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        table = pending.pop()
        dependencies[table] = _referenced_tables(table)
        pending += [
            upstream for upstream in dependencies[table] if upstream not in dependencies
        ]
    ctes = (
        f"{table} AS (\n{_text(table)})"
        for table in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
