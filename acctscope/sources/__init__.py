"""Readers for the account export, its snapshots and the service extracts."""

from acctscope.sources.tables import ROW_ORDER, TABLES, read_table, with_row_order
from acctscope.sources.files import read_delivered, read_extract, without_headers

__all__ = [
    "ROW_ORDER",
    "TABLES",
    "read_delivered",
    "read_extract",
    "read_table",
    "with_row_order",
    "without_headers",
]
