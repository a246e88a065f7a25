"""A folder of Parquet tables with the write rules the jobs need.

* ``overwrite``: rebuild a table.
* ``upsert``: replace whole rows by key; rows whose values did not change keep
  their ``created_at`` stamp, so a rerun leaves the table unchanged.
* ``replace_keys``: replace every row of the given key values, so a key value
  with no new rows is cleared.
* ``replace_partitions``: replace the whole content of some partitions, for large
  partitioned tables.

Every write goes to a folder of its own below the table's folder
(``store_version=1``, ...), and none changes what an earlier one wrote. A folder holds the
whole table, or new content for some of its partitions. Readers take every
partition from the newest folder that has it, and see only folders that were
written to their end; a failed or stopped write leaves the table as it was.
What two newer writes have replaced is removed if this process wrote it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import shared_dir

#: Spark reads the folders of versions as a partition column, which must not be one of a table's own columns.
VERSION = "store_version"
#: In a folder that holds only some partitions.
PARTIAL = "_PARTIAL"
#: Versions that this process wrote, by table folder.
_written: dict[str, set[int]] = {}


def schema_text(df: DataFrame) -> str:
    """The columns and types of a DataFrame as a schema string."""
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema.fields)


def _folder(number: int) -> str:
    return f"{VERSION}={number}"


def _layered(versions: dict[int, set[str]]) -> dict[int, set[str]]:
    """The newest complete version that holds the whole table, and the later ones that hold some partitions."""
    complete = {number: held for number, held in versions.items() if "_SUCCESS" in held}
    whole = max((number for number, held in complete.items() if PARTIAL not in held), default=None)
    return {number: held for number, held in complete.items() if whole is not None and number >= whole}


class TableStore:
    """Parquet tables below one root folder, written with the rules above."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> dict[int, set[str]]:
        """What the folder of each version holds: partition folders or files, and marks."""
        jvm = self.spark.sparkContext._jvm
        plain = re.sub(r"([][{}*?\\])", r"\\\1", f"{self.root}/{name}")
        folders = f"{plain}/{VERSION}=*"
        versions: dict[int, set[str]] = {}
        # A write that failed early may have left an empty folder.
        for pattern in (folders, f"{folders}/*"):
            found = self._files().globStatus(jvm.org.apache.hadoop.fs.Path(pattern))
            for path in jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found) or ():
                version, _, entry = path.toString().rpartition(f"/{VERSION}=")[2].partition("/")
                versions.setdefault(int(version), set()).add(entry)
        return dict(sorted(versions.items()))

    def _layers(self, name: str) -> dict[int, set[str]]:
        return _layered(self._versions(name))

    def exists(self, name: str) -> bool:
        """Whether a table has been written."""
        return bool(self._layers(name))

    def read(self, name: str, schema: str) -> DataFrame:
        """The stored rows, or no rows with ``schema`` when the table does not exist yet."""
        layers = self._layers(name)
        if len(layers) == 1:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{_folder(*layers)}")
        newest = {entry: number for number, held in layers.items() for entry in held if "=" in entry}
        empty = self.spark.createDataFrame([], schema)
        if not newest:
            return empty
        paths = [f"{self.root}/{name}/{_folder(number)}/{partition}" for partition, number in newest.items()]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths).select(
            *empty.columns)

    def path(self, name: str) -> str:
        """The folder of the newest version that holds the whole table."""
        return f"{self.root}/{name}/{_folder(next(iter(self._layers(name)), 1))}"

    def read_partitions(self, name: str, schema: str, column: str, values: Sequence) -> DataFrame:
        """The stored rows of some partitions; the filter on the partition column prunes the others."""
        wanted = F.col(column).isin([value for value in values if value is not None])
        return self.read(name, schema).where(wanted | F.col(column).isNull() if None in values else wanted)

    def _forget(self, name: str) -> None:
        """Remove what this process wrote and two newer writes have replaced."""
        versions = self._versions(name)
        layers = _layered(versions)
        made = _written.get(f"{self.root}/{name}", set())
        older = [number for number, held in versions.items() if number < min(layers) and "_SUCCESS" in held
                 and PARTIAL not in held]
        replaced = [(number,) for number in versions if older and number < older[-1]]
        newest_first = sorted(layers, reverse=True)
        for partition in {entry for held in layers.values() for entry in held if "=" in entry}:
            replaced += [(number, partition) for number in [n for n in newest_first if partition in layers[n]][2:]]
        for number, *partition in replaced:
            if number in made:
                self._files().delete(self._path(name, _folder(number), *partition), True)

    def _write(self, df: DataFrame, name: str, partition_by: Sequence[str], partial: Sequence[str] | None = None) -> None:
        """Write a new version; ``partial`` names the partition folders that it replaces, if not all."""
        number = max(self._versions(name), default=0) + 1
        if partial is not None:
            files = self._files()
            for partition in partial:
                files.mkdirs(self._path(name, _folder(number), partition))
            files.create(self._path(name, _folder(number), PARTIAL), True).close()
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        _written.setdefault(f"{self.root}/{name}", set()).add(number)
        writer.mode("append" if partial is not None else "errorifexists").parquet(f"{self.root}/{name}/{_folder(number)}")
        self._forget(name)

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Rebuild a table (optionally partitioned) and return it read back."""
        self._write(df, name, partition_by)
        return self.read(name, schema_text(df)).select(*df.columns)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the shared checkpoint folder and return it read from there (lineage cut)."""
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str], stamp: str | None = None,
               covers: Column | None = None) -> DataFrame:
        """Insert or replace whole rows by key; returns the stored rows of the written keys.

        ``covers`` tells for which stored rows ``df`` is complete: those whose key it lacks are removed.
        """
        df = self.materialize(df)
        old = self.read(name, schema_text(df) + (f", `{stamp}` timestamp" if stamp else ""))
        new = df
        if stamp:
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in df.columns]
            new = df.alias("n").join(old.alias("o"), reduce(Column.__and__, same), "left").select(
                "n.*", F.coalesce(F.col(f"o.{stamp}"), F.current_timestamp()).alias(stamp))
        others = old.join(df.select(*keys), list(keys), "left_anti")
        if covers is not None:
            others = others.where(~covers)
        stored = self.overwrite(name, others.unionByName(new))
        return stored.join(df.select(*keys), list(keys), "left_semi")

    def replace_keys(self, name: str, df: DataFrame, key: str, values: DataFrame) -> DataFrame:
        """Replace all rows whose ``key`` is in ``values`` (one column ``key``) by the rows of ``df``."""
        values = self.materialize(values.select(key).distinct())
        others = self.read(name, schema_text(df)).join(values, key, "left_anti")
        return self.overwrite(name, others.unionByName(df)).join(values, key, "left_semi")

    def replace_partitions(self, name: str, content: DataFrame, column: str, touched: Sequence, sort_by: Sequence[str] = ()
                           ) -> None:
        """Make ``content`` the whole content of the ``touched`` partitions; the others stay as they are.

        ``touched`` are plain values such as months or numbers. Files are sorted by ``sort_by``, so that a filter on
        these columns skips most of a file.
        """
        rows = content.hint("rebalance", column).sortWithinPartitions(column, *sort_by)
        folders = [f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for value in touched]
        self._write(rows, name, [column], folders if self.exists(name) else None)

    def row_count(self, name: str) -> int:
        """Row count read back from the stored files; no column is read for it."""
        return self.read(name, "none boolean").count()
