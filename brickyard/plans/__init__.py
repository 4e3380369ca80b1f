"""Runnable reports over a folder of catalog tables, and their reference SQL.

``reference_sql(name)`` returns the SQL (DuckDB dialect, over views named like
the catalog tables) that states what report ``name`` returns, for the reports
whose result SQL can state exactly.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
