"""Reference implementations of the queries in DuckDB SQL, written for simplicity rather than scale.

Each `.sql` file is a single SELECT over the input tables and other definitions, referenced by file name without
the extension. The tests check each query's output against its definition.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/*.sql")
    }


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_statements())


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the definition `name`, with its dependencies as CTEs."""
    deps, pending = {}, [name]
    while pending:
        cte = pending.pop()
        deps[cte] = sorted(
            list_definition_names()
            & set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[cte]))
        )
        pending.extend(dep for dep in deps[cte] if dep not in deps)
    ctes = (
        f"{cte} AS MATERIALIZED (\n{_load_sql_statements()[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
