"""Reference implementations of the named queries in DuckDB SQL.

They are written for clarity rather than speed and share no code with the Spark jobs, so tests
can cross-check the two. The snapshot's tables must be registered as views.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statement(name: str, folder: Path = _SQL_DIR) -> str:
    """Build a query from `<name>.sql`, recursively adding its `-- uses:` dependencies as CTEs.

    Files not found in `folder` are loaded from this package.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        path = folder / f"{cte_name}.sql"
        sql = (path if path.exists() else _SQL_DIR / path.name).read_text(
            encoding="utf-8"
        )
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
