"""Readers for the feed's tables and streams."""

from firecell.sources.tables import read_table, table_path
from firecell.sources.stream import read_agent_log_files, read_stream, stream_agent_log_files, table_stream, take_new_log_lines

__all__ = ["read_table", "table_path", "read_stream", "table_stream", "read_agent_log_files",
           "stream_agent_log_files", "take_new_log_lines"]
