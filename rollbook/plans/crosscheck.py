"""Independent DuckDB SQL reference implementations of the named queries.

Each `sql/<query>.sql` statement reads the extracts through views named after their files. It may
reference the relations in `sql/shared`, which are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def crosscheck_sql(*folders: Path) -> dict[str, str]:
    """Return a self-contained SQL statement for each query in `folders`, which defaults to `SQL_FOLDER`."""
    folders = folders or (SQL_FOLDER,)
    shared_sql = _read_sql_files(folders, "shared/*.sql")
    return {
        name: _with_shared_ctes(statement, shared_sql)
        for name, statement in _read_sql_files(folders, "*.sql").items()
    }


def _read_sql_files(folders: tuple[Path, ...], pattern: str) -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in sorted(folder.glob(pattern))
    }


def _with_shared_ctes(statement: str, shared_sql: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_sql and name not in ctes:
                collect_dependencies(shared_sql[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{shared_sql[name]})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
