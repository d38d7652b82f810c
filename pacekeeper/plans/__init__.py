"""Jobs over an ingestion folder: each takes ``(spark, tables_dir)`` and returns a
DataFrame, reading the recorded tables it needs and composing the operators.

Where a job's answer can be stated in plain SQL, a ``<job>.sql`` file beside
its module states it over the same tables; the tests compare the two."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL statement of the job ``name`` (``plans/<name>.sql``)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    """Jobs that have a SQL statement of their answer."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
