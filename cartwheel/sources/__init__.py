"""Readers and writers for the files the jobs consume and produce."""

from cartwheel.sources.files import (
    load_table,
    read_orders_jsonl,
    read_stream,
    register_view,
    scan_parquet,
    scan_parquet_tree,
    write_csv,
    write_jsonl,
    write_parquet,
)
from cartwheel.sources.catalog import CATALOG_SCHEMA, read_catalog

__all__ = [
    "CATALOG_SCHEMA",
    "load_table",
    "read_catalog",
    "read_orders_jsonl",
    "read_stream",
    "register_view",
    "scan_parquet",
    "scan_parquet_tree",
    "write_csv",
    "write_jsonl",
    "write_parquet",
]
