"""Load the reference SQL stored alongside the queries.

Each `NAME.sql` file is an unoptimised DuckDB implementation of the query with the same name.
The tests compare the Spark results against it. A `-- uses: a, b` directive includes other
definitions as CTEs.
"""

import functools
import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def read_statement(path: Path) -> str:
    """Read a SQL file and inline its dependencies as CTEs."""
    sql = path.read_text(encoding="utf-8")
    dependencies = [
        name.strip() for line in _USES.findall(sql) for name in line.split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def statement(name: str) -> str:
    """Return the self-contained reference SQL for the named query."""
    return read_statement(statement_files()[name])
