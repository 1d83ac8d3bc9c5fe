"""Reference SQL queries that define each job's expected output.

Each package stores them in its `sql` folder, one file per job. They run on DuckDB over views named
after the input tables and favor clarity over speed; the tests compare job output against them.
A `-- with: a, b` line includes other reference queries as CTEs with those names.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a job has a reference SQL query."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return a job's reference query, with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    directive = re.search(r"^-- with: (.+)$", sql, re.MULTILINE)
    if not directive:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{statement(dependency)})"
        for dependency in directive[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
