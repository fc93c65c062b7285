"""Load the `.sql` files stored alongside the code, which specify each job's output in DuckDB SQL.

They serve as documentation and as an independent check in the tests. A file may query the input tables and
the results of other files, which it declares as dependencies with a `-- uses: a, b` line.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Return the statement in `<name>.sql`, with its transitive dependencies included as CTEs."""
    sql_files = {
        file.stem: file
        for folder in (_PACKAGE, *extra_dirs)
        for file in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
