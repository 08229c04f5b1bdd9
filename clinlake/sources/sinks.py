"""Sinks. Every run writes into a folder of its own, so nothing that a reader may be
reading is ever overwritten and nothing has to be deleted; the newest run replaces the
older ones for its readers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.session import dataset_tag, lake_root, new_run_id


# Surrogate keys mostly follow each other and ids resemble their neighbours: stored as differences they take a fraction
# of the space, which counts most in the appointment fact with its row per doctor row.
PARQUET_OPTIONS = {"parquet.writer.version": "PARQUET_2_0", "compression": "zstd"}


def write_parquet(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to a new path and return it read back with its row count.

    The count of the written table comes from the Parquet footers, not from a data scan.
    """
    df.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out, out.count()


def clustered(df: DataFrame, by: str) -> DataFrame:
    """Lay rows out by one column, NULL last: range partitions hold disjoint, ordered value
    ranges and each partition is sorted, so every written file covers its own slice. Rows without a
    value may be many, so they are spread over several files by their other columns."""
    order = F.col(by).asc_nulls_last()
    return df.repartitionByRange(order, F.when(F.col(by).isNull(), F.xxhash64(*df.columns))).sortWithinPartitions(order)


def write_clustered(df: DataFrame, by: str, path: str, unfold=None) -> tuple[DataFrame, int]:
    """Write ``df`` sorted by ``by`` so that Parquet min/max statistics let filters skip files.

    ``unfold`` makes the rows to write from those that were laid out, where one stands for several.
    """
    laid_out = clustered(df, by)
    return write_parquet(unfold(laid_out) if unfold else laid_out, path)


@dataclass
class RunFolder:
    """The output folder of one run: ``<lake>/<dataset>/<run id>/<table>``."""

    spark: SparkSession
    path: str
    written: dict = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, dataset: str, label: str = "run", root: str | None = None) -> "RunFolder":
        base = (root or lake_root(spark)).rstrip("/")
        return cls(spark, f"{base}/{dataset_tag(dataset)}/{new_run_id(label)}")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, cluster_by: str | None = None, unfold=None) -> DataFrame:
        """Write a table of this run and return it read back."""
        target = self.table_path(name)
        if cluster_by:
            out, rows = write_clustered(df, cluster_by, target, unfold)
        else:
            out, rows = write_parquet(df, target)
        self.written[name] = rows
        return out

    def discard(self) -> None:
        """Delete the tables that this run has written, once nothing reads them any more."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for name in self.written:
            path = hadoop.Path(self.table_path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.written.clear()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))


def file_ranges(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Per written file: name and min/max of ``column`` - shows whether a layout lets filters skip files."""
    df = spark.read.parquet(path)
    return (df.select(F.input_file_name().alias("file"), F.col(column).alias("v"))
              .groupBy("file")
              .agg(F.min("v").alias("min_value"), F.max("v").alias("max_value"), F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("v").isNull()).alias("null_rows")))
