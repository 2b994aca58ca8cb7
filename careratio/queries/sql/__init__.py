"""Reference implementations of the named queries in DuckDB SQL over the input tables.

Tests compare the Spark jobs against these statements. To stay independent of the Spark
implementation, they use plain windows and joins, and round with 128-bit integers. Each file can
select from the others by name.
"""

import re
from importlib.resources import files

# CTE name to source table. `typed_cells.sql` is a template for each table with the raw columns.
_CELL_SOURCES = {
    "raw_cells": "readmissions_raw",
    "history_cells": "readmissions_history",
    "correction_cells": "readmission_corrections",
    "request_cells": "dashboard_requests",
    "reply_cells": "model_replies",
}


def _read_sql_file(name: str) -> str | None:
    if name in _CELL_SOURCES:
        return _read_sql_file("typed_cells").replace(
            "source_table", _CELL_SOURCES[name]
        )
    sql_file = files(__name__) / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def inline_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of `sql` as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name not in dependencies and (body := _read_sql_file(name)) is not None:
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    ctes = {**dependencies, "result": sql}
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def statement(name: str) -> str:
    """Return the SQL statement for the named query, with its dependencies inlined."""
    sql = _read_sql_file(name)
    if sql is None:
        raise KeyError(name)
    return inline_dependencies(sql)
