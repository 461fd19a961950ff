"""Reference SQL statements, in DuckDB's dialect, that define the expected query results.

Each package stores them in its ``sql`` folder, one file per result. They favor clarity over speed,
and the tests validate the Spark jobs against them. A statement declares its dependencies with a
``-- uses: a, b`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all reference statements."""
    return set(_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    uses_lines = re.findall(
        r"^-- uses: (.*)$", _files()[name].read_text(), re.MULTILINE
    )
    direct_deps = re.findall(r"\w+", " ".join(uses_lines))
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def statement(name: str) -> str:
    """Combine ``name`` and its dependencies into one query over views named after the tables."""
    ctes = [
        f"{cte_name} AS (\n{_files()[cte_name].read_text()})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
