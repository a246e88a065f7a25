"""Shared plumbing of the jobs: the default table store and job logging."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from mercato.session import default_store_root
from mercato.sinks import TableStore

log = logging.getLogger("mercato")

# CSV exports: a header row, UTF-8 without a byte-order mark, values quoted where needed and written with
# their spaces (Spark trims leading and trailing spaces on write unless told not to).
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def store_for(spark: SparkSession, data_dir: str, store: TableStore | None) -> TableStore:
    """The given store, or the default one for this input folder below the shared folder."""
    return store if store is not None else TableStore(spark, f"{default_store_root(spark, data_dir)}/tables")


def export_dir(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> str:
    """Folder of an export: the given one, or one below the shared folder for this input."""
    return out_dir if out_dir is not None else f"{default_store_root(spark, data_dir)}/exports/{name}"
