"""Reference SQL kept beside the plans.

Each ``sql/<name>.sql`` file states, in plain SQL over the raw feed tables,
what the query of the same name returns. Tests run it in an embedded SQL
engine and compare with the Spark plan's rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
