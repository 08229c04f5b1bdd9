"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    """The number of edges and an order-free digest of them: equal when a step changed nothing."""
    digest = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (src, dst); component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Chains shrink by half in each pair of steps, so
    their number grows with the logarithm of the longest path. The smallest neighbour is
    pre-aggregated, and no step needs the neighbours of a node together. Steps are cut with
    reliable checkpoints. Null ends and loops are ignored.
    """
    src, dst = F.col("src"), F.col("dst")
    edges = cut_lineage(edges.where(src != dst).select(
        F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(dst.alias("src"), src.alias("dst")))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select(
            F.col("src").alias("node"), F.least("src", "low").alias("low"))
        # each larger neighbour of a node now points to the node's smallest neighbour
        large = (edges.join(lowest, dst == F.col("node")).select(src, F.col("low").alias("dst"))
                 .distinct())
        lowest = large.groupBy("src").agg(F.min("dst").alias("low")).withColumnRenamed("src", "node")
        # each smaller neighbour too, and so does the node itself
        small = (large.join(lowest, src == F.col("node")).select(dst.alias("src"), F.col("low").alias("dst"))
                 .where(src != dst))
        after = small.union(lowest.select(F.col("node").alias("src"), F.col("low").alias("dst"))).distinct()
        edges = cut_lineage(after)
        new = _state(edges)
        if new == state:
            break
        state = new
    roots = edges.select(dst.alias("node"), dst.alias("component")).distinct()
    return edges.select(src.alias("node"), dst.alias("component")).union(roots)
