"""A keyed table in files of separate key ranges, changed file by file.

Rows are sorted by key when they are written, and every version of the table
lists its files with their lowest and highest key.  A lookup opens only the
files whose range holds the key.  A batch of changes rewrites only the files
that hold a changed key; the next version takes all others over as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.sources.versions import VersionStore

FILE_ROWS = 1_000_000


class KeyedFiles:
    """The table under ``root``, keyed by the column ``key``, with about ``file_rows`` rows a file."""

    def __init__(self, spark: SparkSession, root: str, key: str, file_rows: int = FILE_ROWS):
        self.spark, self.root, self.key, self.file_rows = spark, root.rstrip("/"), key, file_rows
        self.store = VersionStore(spark, f"{self.root}/versions")

    def files(self) -> DataFrame:
        """``path, low, high, rows`` of the newest version's files."""
        return self.store.read("files")

    def _open(self, files: DataFrame) -> DataFrame:
        paths = [r.path for r in files.select("path").collect()]
        return self.spark.read.parquet(*paths) if paths else self.store.read("empty")

    def read(self) -> DataFrame:
        """The whole table."""
        return self._open(self.files())

    def find(self, value) -> DataFrame:
        """The rows whose key is ``value``, from the files that may hold it; none for NULL."""
        return self._open(self.files().where(F.lit(value).between(F.col("low"), F.col("high")))).where(F.col(self.key) == F.lit(value))

    def _write(self, rows: DataFrame, count: int, most: int | None = None) -> DataFrame:
        """Write ``rows``, ``count`` of them, by key ranges into a fresh folder, as ``most`` files at most; returns its files."""
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        files = max(1, -(-count // self.file_rows))
        ranged = rows.repartitionByRange(min(files, most or files), self.key).sortWithinPartitions(self.key)
        ranged.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path).select(F.col("_metadata.file_path").alias("path"), self.key)
        return written.groupBy("path").agg(F.min(self.key).alias("low"), F.max(self.key).alias("high"), F.count("*").alias("rows"))

    def replace(self, table: DataFrame) -> None:
        """Publish ``table`` as the next version.  Rows without a key are kept, but no lookup finds them."""
        self.store.write_version({"files": self._write(table, table.count()).coalesce(1), "empty": table.limit(0)})

    def merge(self, saved: DataFrame, removed: DataFrame | None = None) -> int:
        """Publish the table with ``saved`` in place of all rows of the same keys, and without the keys ``removed``.

        ``saved`` has the table's columns and each key once; ``removed`` has the
        key column.  New keys get files of their own, so that the ranges of the
        others stay narrow.  Returns how many files were rewritten."""
        keys = saved.select(self.key)
        keys = keys if removed is None else keys.union(removed.select(self.key))
        keys = keys.distinct()
        table, files = self.read(), self.files()
        # Only the key column of the table is read to find the files to rewrite.
        held = table.select(self.key, F.col("_metadata.file_path").alias("path")).join(keys, self.key, "left_semi")
        touched = held.select("path").distinct().persist()
        old = self._open(touched)
        kept = old.join(keys, self.key, "left_anti")
        known = old.select(self.key).distinct()
        changed = kept.unionByName(saved.join(known, self.key, "left_semi").select(*kept.columns))
        new = saved.join(table.select(self.key), self.key, "left_anti").select(*kept.columns)
        parts = [files.join(touched, "path", "left_anti")]
        count = touched.count()
        # Ranges differ in size, so a file may hold more than ``file_rows``; rewriting it does not split it.
        for rows, most in ((changed, count), (new, None)):
            if n := rows.count():
                parts.append(self._write(rows, n, most))
        listed = parts[0]
        for part in parts[1:]:
            listed = listed.unionByName(part)
        self.store.write_version({"files": listed.coalesce(1), "empty": kept.limit(0)})
        touched.unpersist()
        return count
