"""Reference implementations of the jobs in DuckDB SQL, used by tests to verify the results.

Each file is named after its job and expects the input tables as views. `{{name}}` expands to the
subquery in `name.sql`, in this directory or under `shared`. Output timestamps are naive UTC.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """Load a job's SQL with all includes expanded."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return expand_includes(path.read_text())


def expand_includes(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
