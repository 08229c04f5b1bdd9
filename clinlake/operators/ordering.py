"""Order-dependent scans done without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.session import ensure_checkpoint_dir


def max_before(df: DataFrame, order_column: str, value_column: str, out: str) -> DataFrame:
    """Add ``out`` = the largest ``value_column`` among rows with a smaller ``order_column``.

    A prefix maximum over a global order. Rows are range-partitioned on the order and pinned
    by a checkpoint; each partition's maximum is combined into a prefix over the (few)
    partitions, and the rest is a running maximum inside each partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pinned = df.orderBy(F.col(order_column).asc()).checkpoint(eager=True)
    part = pinned.withColumn("__p", F.spark_partition_id())
    stats = part.groupBy("__p").agg(F.max(value_column).alias("__pmax"))
    earlier = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    prefix = stats.select("__p", F.max("__pmax").over(earlier).alias("__before_part"))
    inside = Window.partitionBy("__p").orderBy(F.col(order_column).asc()).rowsBetween(Window.unboundedPreceding, -1)
    scanned = part.join(F.broadcast(prefix), "__p").withColumn("__inside", F.max(value_column).over(inside))
    return scanned.withColumn(out, F.greatest("__before_part", "__inside")).drop("__p", "__before_part", "__inside")


def late_changes(changes: DataFrame, id_column: str) -> DataFrame:
    """Changes captured out of order: captured_at earlier than that of some change with a smaller seq."""
    distinct = changes.dropDuplicates(["seq"]).select(id_column, "seq", "action", "captured_at")
    scanned = max_before(distinct, "seq", "captured_at", "__prior")
    late = scanned.where(F.col("captured_at") < F.col("__prior"))
    return late.select(id_column, "seq", "action", "captured_at",
                       (F.unix_micros("__prior") - F.unix_micros("captured_at")).alias("lateness_us"))
