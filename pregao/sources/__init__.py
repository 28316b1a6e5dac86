"""Readers: typed tables, stored history, raw report files on disk."""

from pregao.sources.tables import (
    read_catalog_table, read_table, scan_history_or_empty, table_path,
)
from pregao.sources.files import read_landing_files, read_report_directory, read_tick_files

__all__ = ["read_catalog_table", "read_table", "scan_history_or_empty", "table_path", "read_landing_files",
           "read_report_directory", "read_tick_files"]
