"""Loading of the reference SQL files stored alongside the jobs.

Each file defines a job's expected result in plain DuckDB SQL, without optimizing for scale, and the tests
compare the job's output against it. A ``-- uses: a, b`` line declares dependencies on other SQL files.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def _with_dependencies(name: str) -> dict[str, str]:
    sql = statement_files()[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _with_dependencies(dependency)
    return sql_by_name | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained query for ``name`` over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
