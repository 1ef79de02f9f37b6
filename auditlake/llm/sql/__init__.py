"""DuckDB reference queries for the tests, covering the job logic that plain SQL can express.

Each file is named after its job and expects the input tables as views. The queries use naive
approaches, such as all-pairs comparison, so they are only suitable for small tables.
"""

from pathlib import Path


def load_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text()
