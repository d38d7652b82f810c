"""Structured Streaming versions of the load's monitoring and state-keeping jobs.

Where a job's final table can be stated in plain SQL, ``<job>.sql`` beside this
package states it over the recorded tables; the tests compare the two."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL statement of the final table of streaming job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
