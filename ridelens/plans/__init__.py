"""Reports and analyses composed from the operators.

Some queries come with a plain SQL statement of what they compute
(``<query>.sql`` beside this module), written in the simplest shape --
join then pivot, full expansions, self-joins -- so tests can compare the
optimised DataFrame plans against an independent formulation over the same
tables in DuckDB.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(name: str) -> str:
    """The plain SQL statement of query ``name`` (views: drivers, rides, ride_events)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement_names() -> list[str]:
    """Names of all queries that have a plain SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
