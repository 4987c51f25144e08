"""Reference implementations of the queries in DuckDB SQL, which read the input tables by name.

Each statement is in the ``sql`` directory of its query's package. They serve as documentation and as test oracles, so
they are written for clarity rather than scale. A ``-- uses: a, b`` directive declares a statement's dependencies,
and ``-- with: a = c`` overrides ``a`` with statement ``c`` throughout those dependencies.
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    return set(_files())


def sql(name: str) -> str:
    """Return the SQL for the named statement, including all its dependencies."""
    return expand_with_ctes(f"-- uses: {name}\nSELECT * FROM {name}")


def expand_with_ctes(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs. The statement must not have its own ``WITH`` clause."""
    ctes: dict[str, str] = {}
    _collect_dependencies(statement, ctes)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\n{statement}"


def _collect_dependencies(statement: str, ctes: dict[str, str]) -> None:
    overrides = re.findall(r"^-- with: (\w+) = (\w+)$", statement, re.MULTILINE)
    dependencies = [
        name
        for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
        for name in line.split(", ")
    ]
    for name, source in [*overrides, *zip(dependencies, dependencies, strict=True)]:
        if name not in ctes:
            body = _files()[source].read_text(encoding="utf-8")
            _collect_dependencies(body, ctes)
            ctes[name] = body


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
