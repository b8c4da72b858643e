"""Reference DuckDB queries over the input tables, defining the expected output of each job with exact results.

The queries are stored in the ``sql`` directories next to the jobs. They are written for clarity on small data and
share no logic with the Spark code, so tests can compare the two implementations.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _load_sql_statements(*folders: str) -> dict[str, str]:
    entries = (
        entry
        for folder in folders
        for entry in files("foldwise").joinpath(folder).iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in entries
        if entry.is_file()
    }


def list_defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_load_sql_statements("plans/sql", "streaming/sql"))


def build_job_sql(job_name: str) -> str:
    """Build a job's reference query, prepending the shared views it depends on as CTEs."""
    shared_views = _load_sql_statements("plans/sql/shared")
    ctes = {}

    def collect_ctes(statement: str) -> None:
        for name in sorted(shared_views):
            if name not in ctes and re.search(rf"\b{name}\b", statement):
                collect_ctes(shared_views[name])
                ctes[name] = f"{name} AS (\n{shared_views[name]})"

    statement = _load_sql_statements("plans/sql", "streaming/sql")[job_name]
    collect_ctes(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
