"""Publishing tables together: readers find the newest complete version, never a part of one.

A version is the folder of one run. It becomes visible by a single small file in the log of versions,
written once all of its tables are. A run that breaks off leaves no entry, and a reader that has opened
a version keeps reading that version's folder while later ones are published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clinlake.session import new_run_id
from clinlake.sources.sinks import RunFolder

LOG_SCHEMA = "version int, path string, tables array<string>"


@dataclass(frozen=True)
class Version:
    """One published version: its number and its tables."""

    spark: SparkSession
    number: int
    path: str
    tables: tuple[str, ...]

    def read(self, table: str) -> DataFrame:
        if table not in self.tables:
            raise KeyError(f"version {self.number} has no table {table!r}")
        return self.spark.read.parquet(f"{self.path}/{table}")


class VersionedPlace:
    """A folder that holds the versions of a set of tables. One run publishes at a time."""

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place.rstrip("/")

    def begin(self) -> RunFolder:
        """A new folder for the tables of the next version; readers don't see it yet."""
        return RunFolder(self.spark, f"{self.place}/{new_run_id('version')}")

    def _entries(self) -> list:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.place}/_versions").collect()  # one small row per version
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def publish(self, run: RunFolder) -> Version:
        """Makes all tables written by a run the current version, in one step. Publishing it again changes nothing."""
        entries = self._entries()
        if run.path not in {e.path for e in entries}:
            number = max((e.version for e in entries), default=0) + 1
            self.spark.createDataFrame([(number, run.path, sorted(run.written))], LOG_SCHEMA).coalesce(1).write.mode(
                "append").json(f"{self.place}/_versions")
        return self.current()

    def current(self) -> Version:
        """The newest complete version."""
        entries = self._entries()
        if not entries:
            raise LookupError(f"nothing has been published at {self.place}")
        newest = max(entries, key=lambda e: (e.version, e.path))
        return Version(self.spark, newest.version, newest.path, tuple(newest.tables))
