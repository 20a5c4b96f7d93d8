"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` states in plain SQL (DuckDB dialect) what the job of
the same name returns, over the input tables registered as views under their
own names. Jobs whose result SQL cannot state (models, estimates, OCR text)
have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("homestead.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("homestead.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
