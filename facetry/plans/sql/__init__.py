"""Unoptimized reference implementations of the jobs in DuckDB SQL.

Tests compare each job's output with the query of the same name. Queries expect the portal tables
to be registered as views. A ``{{name}}`` placeholder expands to the query in ``_name.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_sql(name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Load the query ``name`` from ``sql_dir``, recursively expanding shared subqueries."""
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(f'_{match[1]}')})", template
    )


def list_sql_jobs(sql_dir: Path = _SQL_DIR) -> list[str]:
    """Return the sorted names of jobs that have a reference query in ``sql_dir``."""
    return sorted(path.stem for path in sql_dir.glob("[!_]*.sql"))
