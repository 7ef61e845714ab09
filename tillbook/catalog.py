"""Job registry, and the reference SQL for jobs with exact results."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tillbook import cleaning, models, plans, quality, reports, streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, cleaning, quality, reports, models, streaming)
    for name in package.__all__
}

_SUBQUERY_PLACEHOLDER = re.compile(r"\{\{ *(\w+)\.(\w+) *\}\}")


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none.

    Queries are stored in the `sql` directory of the job's package. They are short reference
    implementations that the tests compare each job against, and are not meant to scale. A
    `{{ package.name }}` placeholder includes another of these files as a subquery.
    """
    root_package, *submodules = job.__module__.split(".")
    return (
        load_sql_statement(submodules[0], job.__name__)
        if root_package == "tillbook"
        else None
    )


def load_sql_statement(package: str, name: str) -> str | None:
    """Load a query from a package's `sql` directory with subqueries expanded, or None if missing."""
    sql_file = resources.files(f"tillbook.{package}") / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = sql_file.read_text(encoding="utf-8")
    return _SUBQUERY_PLACEHOLDER.sub(
        lambda match: f"(\n{load_sql_statement(match[1], match[2])})", template
    )
