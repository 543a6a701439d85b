"""Writers for micro-batches and batch frames."""

from .message_log import MessageLog
from .writers import (UpsertTable, append_landed_topic, append_parquet, jdbc_append, record_progress,
                      recording_progress, write_topic)

__all__ = ["MessageLog", "UpsertTable", "append_landed_topic", "append_parquet", "jdbc_append", "record_progress",
           "recording_progress", "write_topic"]
