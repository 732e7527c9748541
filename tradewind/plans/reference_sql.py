"""Reference SQL for the queries, as DuckDB statements over views named after
the tables (``trade_records``, ``trade_lines``, ``lineitem`` ...).

Each statement states independently what its query returns; tests run both
and compare the rows.  The statements live in ``sql/<query>.sql`` beside this
module.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of query ``name``."""
    return resources.files("tradewind.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Every query that has reference SQL."""
    folder = resources.files("tradewind.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
