"""Reference implementations of the queries in DuckDB SQL over the input tables.

Each statement is stored in the `sql` directory of its query's package, and tests compare its result
with the Spark job's. The `-- uses: a, b` directive includes statements `a` and `b` as CTEs. The
`-- with a as: b` directive makes all statements read table `b` in place of `a`.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBSTITUTION_DIRECTIVE = re.compile(r"^-- with (\w+) as: (\w+)$", re.MULTILINE)


def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    paths, ctes = statement_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for table, replacement in _SUBSTITUTION_DIRECTIVE.findall(sql):
            ctes[table] = f"{table} AS (FROM {replacement})"
        for line in _USES_DIRECTIVE.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
