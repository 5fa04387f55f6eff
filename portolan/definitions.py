"""Reference implementations of the queries in plain DuckDB SQL.

Each ``sql/<name>.sql`` next to a package's queries defines the expected result of the query with
that name, favouring simplicity over scalability. The tests compare the Spark output against these
definitions. A definition can reference the input tables and other definitions as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def names() -> list[str]:
    """Return the names of all definitions, including shared intermediate results."""
    return list(_load_sql_definitions())


def build_statement(name: str) -> str:
    """Build a standalone SQL statement for a definition, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for table in re.findall(
            r"\b(?:FROM|JOIN) (\w+)", _load_sql_definitions()[cte_name]
        ):
            if table in _load_sql_definitions() and table not in ctes:
                add_cte(table)
        ctes[cte_name] = (
            f"{cte_name} AS MATERIALIZED (\n{_load_sql_definitions()[cte_name]}\n)"
        )

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
