"""Typed readers for the export tables and the raw CSV export lines."""

from dockflow.sources.tables import TABLE_NAMES, TABLE_SCHEMAS, read_table, read_tables

__all__ = ["TABLE_NAMES", "TABLE_SCHEMAS", "read_table", "read_tables"]
