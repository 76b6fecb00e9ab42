"""Reference DuckDB SQL over the input tables, used to validate each query's result.

Each file is a single SELECT. A table name that matches a shared fragment in ``parts`` resolves
to that fragment as a CTE. A first line such as ``-- with catalog = changed_products``
substitutes one fragment for another throughout the query.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def load_shared_fragments() -> dict[str, str]:
    """Load the shared SQL fragments, keyed by name."""
    return {path.stem: path.read_text("utf-8") for path in _FOLDER.glob("parts/*.sql")}


def build_query_sql(query: str) -> str:
    """Build the query's full SQL statement, with a CTE for each fragment it depends on."""
    body = (_FOLDER / f"{query}.sql").read_text("utf-8")
    fragments = load_shared_fragments()
    for name, replacement in re.findall(r"^-- with (\w+) = (\w+)$", body, re.MULTILINE):
        fragments[name] = f"SELECT * FROM {replacement}\n"
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in fragments and name not in ctes:
                collect_ctes(fragments[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{fragments[name]})"

    collect_ctes(body)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body
