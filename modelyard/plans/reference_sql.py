"""Reference SQL for jobs whose result can be stated as one query.

Each ``<job>.sql`` file in ``modelyard/plans/sql`` computes, in portable SQL over
the source tables (registered as views under their table names), what the job of
the same name returns.  The test suite runs these statements in DuckDB and
compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    folder = resources.files("modelyard.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return (resources.files("modelyard.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in sql_names()}
