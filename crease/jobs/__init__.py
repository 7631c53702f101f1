"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

Beside the job code, ``<job>.sql`` files state in plain SQL (DuckDB dialect,
over the raw tables under their file names) what each deterministic job
returns. Tests run them to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str | None:
    """The expected-result SQL of job ``name``, or None when it has none."""
    path = resources.files(__package__) / f"{name}.sql"
    return path.read_text() if path.is_file() else None


def expected_sql_names() -> list[str]:
    """Names of all jobs that have expected-result SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
