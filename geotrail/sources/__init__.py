"""Readers and writers for the loaded tables and the raw dataset."""

from geotrail.sources.raw import RawDataset, read_raw_tables, read_raw_tree
from geotrail.sources.tables import (
    LoadedTables,
    read_tables,
    write_table,
    write_tables,
)

__all__ = [
    "LoadedTables",
    "RawDataset",
    "read_raw_tables",
    "read_raw_tree",
    "read_tables",
    "write_table",
    "write_tables",
]
