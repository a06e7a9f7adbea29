"""Readers for stored tables and landed pages, and the versioned table store."""

from custodia.sources.tables import read_table, read_tables, SCHEMAS, STORED

__all__ = ["read_table", "read_tables", "SCHEMAS", "STORED"]
