"""Reference SQL of the jobs, for checking them against another engine.

Each ``sql/<name>.sql`` file states in plain SQL what the job of the same
name returns, over the landed tables registered as views under their table
names (DuckDB dialect).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files("streamwise.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs with reference SQL."""
    folder = resources.files("streamwise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
