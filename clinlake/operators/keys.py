"""Gap-free surrogate keys at scale.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are globally sorted (range partitions), the sorted partitions are pinned with a
reliable checkpoint - range bounds are sampled, so a second evaluation could cut the data
differently - and each partition gets an offset equal to the number of rows in the
partitions before it. The offsets table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.session import ensure_checkpoint_dir

_PART = "__key_part"
_ROWID = "__key_rowid"
_NTH = "__key_nth"


def assign_keys(df: DataFrame, key: str, order: list[Column], start: int = 0,
                spread_ties: bool = False, width: Column | None = None) -> DataFrame:
    """Return ``df`` with ``key`` = start+1 .. start+N numbered in ``order``, key first.

    The numbering depends only on the data: rows equal on every ordering column are
    interchangeable. ``spread_ties`` adds a random last sort column so that a very hot
    ordering value is spread over several range partitions instead of one. ``width`` tells how many
    keys a row takes, where that isn't one; ``key`` is the first of them.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_cols = list(order) + ([F.rand(17)] if spread_ties else [])
    pinned = df.orderBy(*sort_cols).checkpoint(eager=True)
    counted = pinned if width is None else pinned.select("*", F.explode(F.sequence(F.lit(1), width)).alias(_NTH))
    positioned = counted.select("*", F.spark_partition_id().alias(_PART),
                                F.monotonically_increasing_id().alias(_ROWID))
    per_part = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias("__rows"), F.min(_ROWID).alias("__first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(_PART, "__first",
                              F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    first = positioned if width is None else positioned.where(F.col(_NTH) == 1)
    keyed = first.join(F.broadcast(offsets), _PART)
    key_col = (F.lit(start) + F.col("__offset") + (F.col(_ROWID) - F.col("__first")) + F.lit(1)).cast("long")
    return keyed.select(key_col.alias(key), *[F.col(c) for c in df.columns])
