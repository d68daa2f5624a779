"""Streaming and batch analytics for search and click logs, on PySpark."""

__version__ = "0.1.0"
