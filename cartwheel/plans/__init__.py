"""Runnable jobs over a folder of tables: each takes ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet``: ``user_records``,
``product_catalog``, ``category_map``, ``label_names`` and
``enriched_orders``.  Jobs that write put their output in a fresh folder below
the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement, kept beside the jobs, that states what job ``name`` returns."""
    return resources.files("cartwheel.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("cartwheel.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
