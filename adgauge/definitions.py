"""Reference SQL definitions of the queries.

Each package keeps its definitions in its ``sql`` directory, written in DuckDB's dialect for clarity
rather than speed. The jobs never run them; the tests use them to verify job output. A definition
may select from the stored tables and from any other definition by name.
"""

import re
from collections.abc import Iterable
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent


def find_definition_files(roots: Iterable[Path] = ()) -> dict[str, Path]:
    """Map definition names to their SQL files, searching this package and ``roots``."""
    return {
        path.stem: path
        for root in (PACKAGE_ROOT, *roots)
        for path in root.glob("*/sql/*.sql")
    }


def build_sql_definition(name: str, roots: Iterable[Path] = ()) -> str:
    """Build a single SQL statement for definition ``name``, with its dependencies as CTEs."""
    files = find_definition_files(roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
