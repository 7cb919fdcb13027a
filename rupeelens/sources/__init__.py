"""Readers and writers: raw exports, CSV files and the warehouse tables."""

from rupeelens.sources.raw import RawTables, load_raw_tables, read_raw_table
from rupeelens.sources.warehouse import (
    checkpoint_root,
    read_table,
    warehouse_root,
    write_table,
)

__all__ = [
    "RawTables",
    "load_raw_tables",
    "read_raw_table",
    "checkpoint_root",
    "read_table",
    "warehouse_root",
    "write_table",
]
