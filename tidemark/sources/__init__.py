"""Typed readers for the event tables and the raw text feeds."""

from tidemark.sources.tables import SCHEMAS, load, table_path

__all__ = ["SCHEMAS", "load", "table_path"]
