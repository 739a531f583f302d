"""End-to-end plans: each public function takes ``(spark, data_dir)``.

``data_dir`` is a folder holding the weather tables as Parquet datasets (see
``pluvio.sources.tables``). Each plan returns a lazy DataFrame; jobs that also
export files say so in their docstrings.

Some plans have a reference formulation in plain SQL beside them
(``<plan>.sql``), written for DuckDB over views named after the tables. Tests
run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of a plan, or None when it has none."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
