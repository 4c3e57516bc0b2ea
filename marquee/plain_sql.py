"""Reference DuckDB SQL for validating query results against a second engine.

Each package stores ``sql/<name>.sql`` alongside its queries. The statements reference input tables by name. A
``-- uses: a, b`` directive includes other SQL files as CTEs named after those files.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql(query_name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return query_name in _find_sql_files()


def sql_for(query_name: str) -> str:
    """Build a self-contained SQL statement for a query, including its dependencies as CTEs."""
    files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
            if dependency and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(query_name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {query_name}"
