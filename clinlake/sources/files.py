"""File-based sources: listing a folder, and CSV files whose records may span lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.sources.csv_lines import join_split_records, load_csv_lines, reject_csv_lines


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Files at a location with size and modification time; file contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
            .select("path", "length", "modificationTime"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files at a location: file_name, line_no (from 1 in each file) and line.

    Large files are read in splits by several tasks. Lines are counted per split first, so that
    each one's number is its place in the split behind the lines of the splits before it. There is one
    such count per split, so these are broadcast and the lines stay where they were read.
    """
    split = ["file_name", "split_start"]
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    sizes = raw.groupBy(*split).agg(F.count(F.lit(1)).alias("lines"), F.min("at").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*split, (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    return raw.join(F.broadcast(offsets), split).select("file_name", (F.col("at") + F.col("offset") + 1).alias("line_no"), "line")


def load_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """The well-formed records of CSV files by position: file_name, line_no (of the record's first line), columns.

    One header line per file is skipped. Records may span lines inside quotes. An unquoted empty
    field is NULL, a quoted one ``''``. What is left out is what ``reject_csv`` returns.
    """
    return load_csv_lines(join_split_records(read_lines(spark, path)), columns)


def reject_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """The malformed records of CSV files with file_name, line_no, line and reason."""
    return reject_csv_lines(join_split_records(read_lines(spark, path)), columns)
