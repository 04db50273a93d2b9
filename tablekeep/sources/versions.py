"""Versioned table sets: stage several tables, then publish them all or none.

Parquet has no transactions, so a set of tables is written under a new
version and becomes visible only when that version's commit marker is
written.  Readers take the newest marked version, so a refused or stopped
load leaves the previous version readable.  The next load reuses the
unmarked version number, so a rerun after a stop publishes the same version.

Every attempt writes to a fresh folder and nothing is ever overwritten or
deleted: the marker names the attempt it publishes.  A single writer per
store is assumed.

Layout under ``root``::

    v=00000001/attempt=<id>/<table>/part-*.parquet
    _commits/version=1/attempt=<id>/part-*.json    (the marker: published tables)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[int, str] = {}

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("tables array<string>, version int, attempt string").json(
                f"{self.root}/_commits"
            )
        except AnalysisException:
            return None

    def _published(self, version: int | None = None, table: str | None = None) -> tuple[int, str] | None:
        """(version, attempt) of ``version``, or of the newest published one (that holds ``table``)."""
        commits = self._commits()
        if commits is None:
            return None
        if version is not None:
            commits = commits.where(F.col("version") == version)
        if table is not None:
            commits = commits.where(F.array_contains("tables", table))
        row = commits.agg(F.max_by(F.struct("version", "attempt"), "version").alias("v")).first()
        if row is None or row.v is None:
            return None
        return int(row.v.version), row.v.attempt

    def latest_version(self) -> int | None:
        found = self._published()
        return None if found is None else found[0]

    def next_version(self) -> int:
        return (self.latest_version() or 0) + 1

    def attempt(self, version: int) -> str:
        """This writer's attempt id for ``version``; a fresh one per store object."""
        return self._attempts.setdefault(version, uuid.uuid4().hex)

    def path(self, version: int, table: str, attempt: str | None = None) -> str:
        return f"{self.root}/v={version:08d}/attempt={attempt or self.attempt(version)}/{table}"

    def stage(self, version: int, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write every table under this attempt of ``version`` and return
        DataFrames that read the staged files back."""
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(self.path(version, name))
        return {name: self.spark.read.parquet(self.path(version, name)) for name in tables}

    def publish(self, version: int, tables: list[str]) -> None:
        attempt = self.attempt(version)
        marker = self.spark.createDataFrame([(sorted(tables),)], "tables array<string>")
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/version={version}/attempt={attempt}"
        )

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """``table`` as of ``version`` (default: the newest version that holds it)."""
        found = self._published(version, table)
        if found is None:
            raise FileNotFoundError(f"no published version of {table} under {self.root}")
        return self.spark.read.parquet(self.path(found[0], table, found[1]))

    def write_version(self, tables: dict[str, DataFrame]) -> int:
        """Stage and publish ``tables`` as the next version."""
        version = self.next_version()
        self.stage(version, tables)
        self.publish(version, list(tables))
        return version
