"""Source-priority deduplication: one whole row per key, the most trusted source winning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tag_source(df: DataFrame, priority: int) -> DataFrame:
    """Add the source priority (1 is the most trusted)."""
    return df.withColumn("priority", F.lit(priority).cast("int"))


def keep_first_per_key(df: DataFrame, key: str, order: list[Column], rank_col: str = "rn") -> DataFrame:
    """Keep the first row of each key in ``order``; the rank column (always 1) is kept.

    Written as ``row_number() = 1`` so that Spark plans a group limit on both sides of the
    shuffle: each map task already keeps one row per key, so a very hot key ships one row
    per task rather than all of its rows.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1)


def priority_merge(sources: list[DataFrame], key: str, tie_columns: list[str]) -> DataFrame:
    """Union the sources (first = priority 1) and keep one whole row per key.

    Ties within a priority go to the row that sorts first on ``tie_columns``, ascending,
    NULL last; fields are never combined across rows.
    """
    tagged = [tag_source(df, i + 1) for i, df in enumerate(sources)]
    combined = tagged[0]
    for other in tagged[1:]:
        combined = combined.unionByName(other)
    order = [F.col("priority").asc()] + [F.col(c).asc_nulls_last() for c in tie_columns]
    return keep_first_per_key(combined, key, order)
