"""Streaming jobs and the runner that starts them."""

from .runner import drain, drain_to_files, start

__all__ = ["drain", "drain_to_files", "start"]
