"""Readers for captured topics, stored tables and streams."""

from logsluice.sources.tables import (
    distinct_messages,
    read_messages,
    read_table,
    table_path,
)
from logsluice.sources.streams import message_stream, table_stream

__all__ = [
    "distinct_messages", "read_messages", "read_table", "table_path",
    "message_stream", "table_stream",
]
