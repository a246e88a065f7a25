"""Parquet tables written by the jobs."""

from mercato.sinks.tables import TableStore

__all__ = ["TableStore"]
