"""Result SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``sql/<job>.sql`` file beside the job modules computes that job's result from
the same tables, registered as views under their names, with JSON functions instead
of Spark's VARIANT.  Timestamps come out as UTC wall-clock values.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job that has result SQL."""
    root = resources.files("feedmerge.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in root.iterdir() if p.name.endswith(".sql")}
