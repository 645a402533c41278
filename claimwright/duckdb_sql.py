"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark jobs.

Each is stored in the ``sql`` directory of its query's package and named after its result. A statement may
select from another by that name; input tables must be registered as views under their own names.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_statements()


def statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as topologically sorted CTEs."""
    sql_by_name = _load_sql_statements()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            sql_by_name.keys()
            & set(_TABLE_REFERENCE_PATTERN.findall(sql_by_name[current]))
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
