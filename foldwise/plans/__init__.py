"""End-to-end batch jobs, one package per data domain.

A job takes a session and its input paths, and returns its result as a DataFrame. Jobs that also
write tables, exports or reports take an ``output_dir``.

If a job's result can be expressed in plain SQL, the ``sql`` folder next to the job contains that query in
DuckDB's dialect. Tests use it as an independent reference implementation.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function as a job, exposing it on the command line under its function name."""
    JOBS[function.__name__] = function
    return function


def get_result_sql(job: Callable) -> str | None:
    """Return the reference SQL query for a job's result, or None if it has none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _load_sql(path) if path.exists() else None


def get_named_sql(name: str) -> str:
    """Return the SQL query called ``name``, which must exist in exactly one job package."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return _load_sql(path)


def _load_sql(path: Path) -> str:
    # Expand each ``{{name}}`` placeholder to the named query, as a subquery.
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"({get_named_sql(match[1])})",
        path.read_text("utf-8"),
    )
