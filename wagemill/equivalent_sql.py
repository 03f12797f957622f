"""Reference DuckDB SQL for jobs, used as documentation and to verify job output in tests.

Each statement is stored as a `.sql` file in a `sql` directory next to the job's code. A `${name}`
placeholder expands to the statement in `name.sql`, wrapped in parentheses.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_sql_references(statement: str) -> str:
    """Recursively replace each `${name}` placeholder with the referenced statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{equivalent_sql(match[1])})", statement
    )


def equivalent_sql(name: str) -> str:
    """Return the named statement with all references expanded. It queries views named after the tables."""
    return expand_sql_references(SQL_FILES[name].read_text(encoding="utf-8"))
