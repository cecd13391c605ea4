"""Independent DuckDB statements of what each query returns.

Each ``<query>.sql`` file states a query's result over the source tables
registered as views under their own names. Tests run them in DuckDB and
compare with the Spark operators.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
