"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each lives in the `sql` directory of its query's package and reads the input tables by name. They
serve as specifications: the tests compare every query with its reference SQL. No job runs them.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_reference_sql(name: str) -> bool:
    return name in _load_statements()


def build_reference_sql(name: str) -> str:
    """Build a runnable SQL statement, with its `-- uses:` dependencies prepended as CTEs."""
    sql = _load_statements()[name]
    dependencies = [
        dep for line in USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{build_reference_sql(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
