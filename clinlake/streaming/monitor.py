"""Streams that deduplicate and monitor the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clinlake.operators.changes import BATCH_INTERVAL


def _trigger(writer, trigger: str):
    return writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)


def start_dedup(spark: SparkSession, source: str, schema: StructType, out_path: str, checkpoint: str,
                trigger: str = "availableNow", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each change of a feed once (copies share ``seq``) to a Parquet table.

    No watermark is used, because late rows must be kept: the state holds every seq seen.
    The file sink and the checkpoint make the output exactly-once across restarts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deduped = reader.parquet(source).dropDuplicates(["seq"])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_change_volume(spark: SparkSession, feed: str, source: str, schema: StructType, id_column: str,
                        out_path: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Stream one feed's distinct changes, tagged with feed and five-minute window, to a table."""
    rows = (spark.readStream.schema(schema).parquet(source).dropDuplicates(["seq"])
            .select(F.lit(feed).alias("feed"), F.window("captured_at", BATCH_INTERVAL).start.alias("window_start"),
                    "action", "seq", F.col(id_column).alias("id")))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def change_volume(tagged: DataFrame) -> DataFrame:
    """Per feed, window and action: distinct changes and distinct ids."""
    return tagged.groupBy("feed", "window_start", "action").agg(
        F.count_distinct("seq").alias("changes"), F.count_distinct("id").alias("keys"))
