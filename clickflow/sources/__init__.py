"""Readers for the log tables and for raw text day directories."""

from clickflow.sources.tables import (
    read_table,
    raw_log_lines,
    key_dictionary,
    route_partitions,
    ingested_files,
    login_receipts,
)

__all__ = [
    "read_table",
    "raw_log_lines",
    "key_dictionary",
    "route_partitions",
    "ingested_files",
    "login_receipts",
]
