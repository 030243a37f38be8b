"""Reference DuckDB queries for testing each job's result. They are not designed to scale.

Each query is stored next to its job as ``<job>.sql``. It may use the input tables, registered under
their own names, and the shared CTEs in ``shared_steps.sql``. Timestamps are returned as naive UTC.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to make ``query`` self-contained."""
    shared_ctes = (
        Path(__file__).with_name("shared_steps.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def get_job_sql(job: Callable) -> str | None:
    """Return the reference query for ``job``, or None if it has no single correct result."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )
