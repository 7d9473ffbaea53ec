"""DuckDB statements of what some queries return, kept beside the operators as ``.sql``
files named for the query.  They read the stored tables as views under their own names
and serve as independent checks of the Spark plans."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The text of ``<name>.sql`` next to this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_names() -> list[str]:
    """Every query that has a DuckDB statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
