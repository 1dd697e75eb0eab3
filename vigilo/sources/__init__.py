"""Sources and sinks: table scans, text files, bundles, reports and XML."""

from .tables import as_date, read_table, snapshot_scan, sql_source, table_path

__all__ = ["as_date", "read_table", "snapshot_scan", "sql_source", "table_path"]
