"""Readers: Parquet tables with declared schemas, JDBC tables and the HTTP fetcher."""

from wxspark.sources.tables import read_history_window, read_table

__all__ = ["read_history_window", "read_table"]
