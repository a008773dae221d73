"""Reference SQL queries for jobs whose results are exactly defined.

Each subject package keeps its queries in a ``sql`` directory. They use the DuckDB dialect and refer
to input tables by name. They favor simplicity over scalability, and the tests compare the Spark
jobs' results against them. A ``${name}`` placeholder refers to the query of that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent


def find_sql_files() -> dict[str, Path]:
    """Return the path of every reference query, keyed by file stem."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def expand_sql_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named query as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match.group(1))})", sql)


def load_sql(name: str) -> str:
    """Load the named query and expand its placeholders."""
    return expand_sql_references(find_sql_files()[name].read_text(encoding="utf-8"))
