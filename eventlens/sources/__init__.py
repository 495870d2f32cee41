"""Readers and writers: tables, topic folders, the ride text feed, snapshots."""

from eventlens.sources.tables import read_table, read_table_stream, table_path

__all__ = ["read_table", "read_table_stream", "table_path"]
