"""Readers for topics, tables and record files."""

from .tables import read_jdbc, read_lines, read_table, table_path
from .topic import landed_topic, landed_topic_stream, read_topic, read_topic_batch

__all__ = ["landed_topic", "landed_topic_stream", "read_jdbc", "read_lines", "read_table",
           "read_topic", "read_topic_batch", "table_path"]
