"""Typed table scans, snapshot sinks and historical-layout conformance."""

from reelyard.sources.tables import load_table, load_tables, table_path, write_table

__all__ = ["load_table", "load_tables", "table_path", "write_table"]
