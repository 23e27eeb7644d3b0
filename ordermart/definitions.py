"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

Each package stores its statements in `sql/`, one file per result, and a statement can reference
another as a table. They share no code with the Spark plans, which are tested against them.
"""

import re
from functools import cache
from importlib import resources


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements in the package, keyed by name."""
    sql_dirs = (package / "sql" for package in resources.files("ordermart").iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def build_standalone_query(query: str) -> str:
    """Prepend the dependencies of `query` as CTEs so that it needs only the raw tables."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statements() and name not in ctes:
                collect_dependencies(statements()[name])
                ctes[name] = f"{name} AS (\n{statements()[name]}\n)"

    collect_dependencies(query)
    with_clause = "WITH " + ",\n".join(ctes.values()) + "\n" if ctes else ""
    return f"{with_clause}SELECT * FROM (\n{query}\n)"


def definition(name: str) -> str:
    """Return the standalone reference SQL for the named result."""
    return build_standalone_query(statements()[name])
