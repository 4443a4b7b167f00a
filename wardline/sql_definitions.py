"""DuckDB reference queries that define each job's expected output, independent of Spark and scale.

Each query is named after its job and stored in the `sql` directory next to the job's code. It reads
tables as views and can include another query as a subquery by naming it in double braces.

DuckDB uses floating-point division. To round a quotient exactly, the queries use integer division
with one extra decimal place, as in `round((sum(x) * 1000)::hugeint // count(*) * 0.001, 2)`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def sql_definitions(*more_folders: Path) -> dict[str, str]:
    """Load every query in this package and `more_folders`, keyed by name and with subqueries expanded."""
    paths = sorted(
        path
        for folder in (Path(__file__).parent, *more_folders)
        for path in folder.rglob("*.sql")
    )
    templates = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def render_query(name: str) -> str:
        return _SUBQUERY_PATTERN.sub(
            lambda match: f"(\n{render_query(match[1])})", templates[name]
        )

    return {name: render_query(name) for name in templates}
