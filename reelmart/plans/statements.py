"""Reference SQL queries for validating job output against another engine.

Queries are written for DuckDB, with each file in a data folder exposed as a view of the same name.
A `{{ name }}` placeholder expands to the contents of `name.sql` as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def load_job_sql(job: Callable) -> str | None:
    """Load `<job name>.sql` from the job's directory, or return None if it has no reference SQL."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_includes(sql_path) if sql_path.exists() else None


def _expand_includes(sql_path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        [included_path] = Path(__file__).parents[1].rglob(f"{match[1]}.sql")
        return f"(\n{_expand_includes(included_path)})"

    return _INCLUDE_PATTERN.sub(render_subquery, sql_path.read_text(encoding="utf-8"))
