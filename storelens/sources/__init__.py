"""Sources: stored tables, landed report files, cell grids and survey mail."""

from storelens.sources.tables import read_feed_stream, read_table, table_path

__all__ = ["read_feed_stream", "read_table", "table_path"]
