"""Keep a fact current by merging its change feed as a stream.

Each micro-batch (``foreachBatch``) compacts its new changes with the change log of the batch
before, to one row per id and five-minute window, and writes a complete fact snapshot, computed
from the base fact and that log, into a folder of its own. Consumed changes are not read again.
A small append-only commit log names the committed change logs and snapshots, so:

* readers only ever see complete snapshots (the last committed one);
* a replayed micro-batch (same batch id after a failure) finds its commit and does nothing,
  and a half-written attempt is never read because it was never committed;
* the result depends only on which changes were consumed, not on how arrivals were split
  into micro-batches: a late change still lands in its own five-minute window;
* the stream's own checkpoint records which input files were consumed, so a restart neither
  skips nor repeats them, and a restart with nothing new runs no batch;
* if the commit log is lost, both the stream and its readers stop with an error.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from clinlake.operators import changes as change_ops
from clinlake.operators.cleanse import TRUSTED
from clinlake.operators.star import unfold_appointments
from clinlake.operators.uploads import compact_upload_lines, merge_uploads
from clinlake.sources.files import list_files
from clinlake.sources.sinks import PARQUET_OPTIONS

FIVE_MINUTES = "5 minutes"


def stream_path(folder: str, name: str) -> str:
    """Path that a file stream can watch for one table of a folder (a glob naming it)."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


class CommitLog:
    """Append-only record of committed micro-batches: (batch_id, changes_path, snapshot_path)."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir.rstrip('/')}/_commits"

    SCHEMA = "batch_id long, changes_path string, snapshot_path string"

    def create(self) -> None:
        """Make the (empty) log, so that the first read finds it."""
        self.spark.createDataFrame([], self.SCHEMA).write.mode("append").json(self.path)

    def entries(self) -> list:
        try:
            return self.spark.read.schema(self.SCHEMA).json(self.path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def commit(self, batch_id: int, changes_path: str, snapshot_path: str) -> None:
        row = [(int(batch_id), changes_path, snapshot_path)]
        self.spark.createDataFrame(row, self.SCHEMA).coalesce(1).write.mode("append").json(self.path)

    def latest(self, expected: int):
        """The entry of the last batch, or None before the first; ``expected`` batches have to be there at least."""
        last = max(self.entries(), key=lambda e: e.batch_id, default=None)
        known = last.batch_id + 1 if last else 0
        if known < expected:
            raise RuntimeError(f"{self.path} knows {known} of {expected} merged batches; without the others the fact "
                               "would be wrong. Restore the log, or start again with a new state folder.")
        return last


@dataclass
class FactMergeStream:
    """A stream that merges one change feed into one fact.

    ``compact`` keeps of some changes what a merge needs, in the same layout; ``merge`` takes
    (spark, the compacted changes so far) and returns the complete merged fact.
    """

    name: str
    source: str
    schema: StructType
    state_dir: str
    compact: Callable[[DataFrame], DataFrame]
    merge: Callable[[SparkSession, DataFrame], DataFrame]

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = CommitLog(spark, self.state_dir)
        last = log.latest(batch_id)
        if last and last.batch_id >= batch_id:
            return
        attempt = uuid.uuid4().hex
        changes_path = f"{self.state_dir}/changes/batch={batch_id}/{attempt}"
        known = batch.unionByName(spark.read.schema(self.schema).parquet(last.changes_path)) if last else batch
        self.compact(known).write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(changes_path)
        snapshot_path = f"{self.state_dir}/snapshots/batch={batch_id}/{attempt}"
        merged = self.merge(spark, spark.read.schema(self.schema).parquet(changes_path))
        merged.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(snapshot_path)
        log.commit(batch_id, changes_path, snapshot_path)

    def _finished_batches(self, spark: SparkSession) -> int:
        """How many batches the stream's own checkpoint says are done."""
        try:
            done = list_files(spark, f"{self.state_dir}/_checkpoint/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        last = done.agg(F.max(F.regexp_extract("path", r"/([0-9]+)$", 1).try_cast("long"))).first()[0]
        return 0 if last is None else last + 1

    def start(self, spark: SparkSession, trigger: str = FIVE_MINUTES,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Start the stream; ``trigger`` is a processing-time interval or ``"availableNow"``."""
        log = CommitLog(spark, self.state_dir)
        if not log.entries():
            log.create()
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (reader.parquet(self.source).writeStream.queryName(self.name)
                  .option("checkpointLocation", f"{self.state_dir}/_checkpoint")
                  .foreachBatch(self._apply))
        writer = writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)
        return writer.start()

    def consumed(self, spark: SparkSession) -> DataFrame:
        """What is kept of the changes consumed so far; it belongs to the last complete snapshot."""
        last = CommitLog(spark, self.state_dir).latest(self._finished_batches(spark))
        return spark.read.schema(self.schema).parquet(last.changes_path) if last else spark.createDataFrame([], self.schema)

    def current(self, spark: SparkSession, base: DataFrame) -> DataFrame:
        """The last complete snapshot, or ``base`` before the first batch."""
        last = CommitLog(spark, self.state_dir).latest(self._finished_batches(spark))
        return spark.read.parquet(last.snapshot_path) if last else base


def appointment_merge_stream(source: str, schema: StructType, state_dir: str, fact_path: str,
                             dim_patient_path: str, dim_doctor_path: str) -> FactMergeStream:
    """The fact at ``fact_path`` may be folded; its snapshots are whole."""
    def merge(spark: SparkSession, consumed: DataFrame) -> DataFrame:
        merged = change_ops.merge_appointment_changes(spark.read.parquet(fact_path), consumed,
                                                      spark.read.parquet(dim_patient_path),
                                                      spark.read.parquet(dim_doctor_path))
        return unfold_appointments(merged) if "doctor_steps" in merged.columns else merged
    return FactMergeStream("appointment_merge", source, schema, state_dir,
                           lambda changes: change_ops.compact_changes(changes, "appt_id"), merge)


def billing_upload_stream(source: str, schema: StructType, state_dir: str, fact_path: str, master_path: str,
                          dim_patient_path: str) -> FactMergeStream:
    """Uploaded lines (file_name, line_no, line) merged into the billing fact; trusted bills of the master keep their row."""
    def merge(spark: SparkSession, consumed: DataFrame) -> DataFrame:
        trusted = spark.read.parquet(master_path).where(F.col("data_source") == TRUSTED).select("bill_id")
        return merge_uploads(spark.read.parquet(fact_path), consumed, trusted, spark.read.parquet(dim_patient_path))
    return FactMergeStream("billing_uploads", source, schema, state_dir, compact_upload_lines, merge)


def billing_merge_stream(source: str, schema: StructType, state_dir: str, fact_path: str,
                         dim_patient_path: str) -> FactMergeStream:
    def merge(spark: SparkSession, consumed: DataFrame) -> DataFrame:
        return change_ops.merge_billing_changes(spark.read.parquet(fact_path), consumed,
                                                spark.read.parquet(dim_patient_path))
    return FactMergeStream("billing_merge", source, schema, state_dir,
                           lambda changes: change_ops.compact_changes(changes, "bill_id"), merge)
