"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A prefix is known by a digest. A count-min sketch of all digests never counts too low, so a prefix
that it counts once belongs to one conversation alone: it is a node as it stands. Only prefixes that
may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.session import ensure_checkpoint_dir

#: Rows of the sketch.
SKETCH_ROWS = 3
#: Cells in a row of the sketch for each prefix, and the least and most of them. The largest sketch takes 24 MB
#: as a bitmap; beyond 8 million turns it fills up, and more prefixes are grouped exactly.
CELLS_PER_PREFIX, LEAST_CELLS, MOST_CELLS = 8, 1 << 16, 1 << 26
#: Conversation ids that are put in order together for a digest.
IDS_TOGETHER = 1 << 16


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``, one row for each prefix, and ``ends``, the prefix (``prefix``, ``depth``) at which each conv_id ends."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn the digest of the conversation up to it (``a``, ``b``), and that of the turns before it."""
    content = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = content.select(
        "conv_id", F.row_number().over(in_order).alias("depth"), "role", "text",
        F.lead(F.lit(False), 1, True).over(in_order).alias("last"))
    # Turns are hashed with their places, so that the hashes of a prefix can be combined in any order.
    hashed = placed.select(
        "conv_id", "depth", "last", F.octet_length("text").cast("long").alias("n_bytes"),
        F.xxhash64("depth", "role", "text").alias("x"), F.xxhash64("text", "role", "depth").alias("y"))
    up_to = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    a, b = F.bit_xor("x").over(up_to), F.bit_xor("y").over(up_to)
    return hashed.select("conv_id", "depth", "last", "n_bytes", F.struct(a.alias("a"), b.alias("b")).alias("prefix"),
                         F.struct(a.bitwiseXOR(F.col("x")).alias("a"), b.bitwiseXOR(F.col("y")).alias("b")).alias("parent"))


def _sketch_cells(prefix: Column, width: int) -> list[Column]:
    """The cell of a prefix in each row of the sketch; rows lie one behind the other."""
    mixed = F.xxhash64(prefix)
    return [F.shiftrightunsigned(mixed, 20 * k).bitwiseAND(F.lit(width - 1)) + k * width for k in range(SKETCH_ROWS)]


def _shared_cells(prefixes: DataFrame, width: int) -> np.ndarray:
    """A bitmap of the cells that count more than one, as bytes."""
    counts = prefixes.select(F.explode(F.array(*_sketch_cells(F.col("prefix"), width))).alias("cell")).groupBy("cell").count()
    words = counts.where(F.col("count") > 1).groupBy(F.shiftright("cell", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(cell & 31))")).alias("bits")).toPandas()  # bounded by the sketch
    bitmap = np.zeros(SKETCH_ROWS * width // 32, np.uint32)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return bitmap


def _mark_lone(prefixes: DataFrame) -> DataFrame:
    """Adds ``lone``: the sketch proves that no other conversation has the prefix."""
    wanted = CELLS_PER_PREFIX * max(prefixes.count(), 1)
    width = min(max(1 << wanted.bit_length(), LEAST_CELLS), MOST_CELLS)
    shared = prefixes.sparkSession.sparkContext.broadcast(_shared_cells(prefixes, width))

    @F.pandas_udf("boolean")
    def counted_once(cells: pd.DataFrame) -> pd.Series:
        bits = [shared.value[cells[c].to_numpy() >> 5] >> (cells[c].to_numpy() & 31) & 1 for c in cells]
        return pd.Series(np.minimum.reduce(bits) == 0)

    cells = F.struct(*(c.alias(f"c{k}") for k, c in enumerate(_sketch_cells(F.col("prefix"), width))))
    return prefixes.withColumn("lone", counted_once(cells))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The prefixes of all conversations in ``turns`` (conv_id, turn, role, text).

    ``nodes`` has one row for each distinct sequence of first turns, from the root without turns:
    prefix, depth, conv_id (its smallest member), parent_conv_id (that of its parent; null for the
    root), n_convs (members), n_children, n_leaves (nodes without children in its subtree, itself
    included) and saved_tokens, the bytes of text that its subtree need not hold again.

    Turns are ordered by ``turn``, null first, and then by role and text, so repeated rows are turns of
    their own. A null role or text counts as empty. Turns without a conv_id are left out. Give
    ``conversations`` (conv_id) if some have no turns: they are members of the root. Other columns are
    ignored. Without any conversation there are no nodes.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    prefixes = _mark_lone(_prefixes(turns).checkpoint()).checkpoint()
    maybe_shared = prefixes.where(~F.col("lone"))
    grouped = maybe_shared.groupBy("prefix", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.count_if("last").alias("n_ends"),
        F.max("n_bytes").alias("n_bytes"))
    # A node's own figures stand in the row of its smallest member; those of its subtree are then sums over rows.
    own = grouped.select("conv_id", "depth", ((F.col("n") - 1) * F.col("n_bytes")).alias("saved"),
                         (F.col("n") == F.col("n_ends")).cast("long").alias("leaf"))
    rows = prefixes.join(own, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "prefix", "parent", "last", "lone", F.coalesce("saved", F.lit(0)).alias("saved"),
        F.when(F.col("lone"), F.col("last").cast("long")).otherwise(F.coalesce("leaf", F.lit(0))).alias("leaf"),
        (F.col("lone") | F.col("leaf").isNotNull()).cast("long").alias("node"))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    below = by_depth.rowsBetween(0, Window.unboundedFollowing)
    summed = rows.select(
        "conv_id", "depth", "prefix", "parent", "last", "lone", "node", F.sum("saved").over(below).alias("saved"),
        F.sum("leaf").over(below).alias("leaves"), F.lead("node", 1, 0).over(by_depth).alias("children"),
        F.lag("lone", 1, False).over(by_depth).alias("parent_lone")).checkpoint()

    sums = (F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("children").alias("n_children"),
            F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    shared = summed.where(~F.col("lone")).groupBy("prefix", "depth").agg(
        F.first("parent").alias("parent"), F.max("parent_lone").alias("parent_lone"), *sums)
    lone = summed.where("lone").select(
        "prefix", "depth", "parent", "parent_lone", "conv_id", F.lit(1).cast("long").alias("n_convs"),
        "children", F.lit(1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    nodes = shared.union(lone)

    members = summed.where("depth = 1").select("conv_id", "leaves", "saved", "node")
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        members = known.join(members, "conv_id", "full")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("node").alias("n_children"),
                       F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")).first()
    at_root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    spark = turns.sparkSession
    top = spark.createDataFrame(
        [(0, root.conv_id, None, root.n_convs, root.n_children or 0, root.n_leaves or 1, root.saved_tokens or 0)]
        if root.n_convs else [],
        "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")

    # The children of the root may be very many, but their parent needs no look-up; nor does that of a lone node's child.
    parents = shared.select(F.col("prefix").alias("parent"), (F.col("depth") + 1).alias("depth"),
                            F.col("conv_id").alias("found"))
    looked_up = (F.col("depth") > 1) & ~F.col("parent_lone")
    placed = nodes.where(looked_up).join(parents, ["parent", "depth"]).select(nodes.columns + ["found"]).union(
        nodes.where(~looked_up).withColumn("found", F.when(F.col("depth") > 1, F.col("conv_id")).otherwise(F.lit(root.conv_id))))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    all_nodes = placed.select("prefix", "depth", "conv_id", F.col("found").alias("parent_conv_id"), *figures).union(
        top.select(at_root.alias("prefix"), "depth", "conv_id", "parent_conv_id", *figures))
    ends = summed.where("last").select("conv_id", "prefix", "depth")
    if conversations is not None:
        turnless = members.where(F.col("node").isNull()).select("conv_id", at_root.alias("prefix"), F.lit(0).alias("depth"))
        ends = ends.union(turnless)
    return PrefixTrie(all_nodes, ends)


def digest_ends(ends: DataFrame) -> DataFrame:
    """For each prefix at which conversations end, the SHA-256 of their ids in order, joined by commas.

    Ids are joined in bounded runs, and one hash then takes in the runs of a prefix one after the other,
    so a prefix at which very many conversations end needs no more memory than any other.
    """
    run = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("run")
    runs = ends.groupBy("depth", "prefix", run).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast(
        "array<string>"), ",").alias("ids")).select("depth", F.col("prefix.a").alias("a"), F.col("prefix.b").alias("b"), "run", "ids")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for *key, _, ids in batch.itertuples(index=False):
                if key != now:
                    if state:
                        done.append((*now, state.hexdigest()))
                    now, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["depth", "a", "b", "ends_sha256"])
        if state:
            yield pd.DataFrame([(*now, state.hexdigest())], columns=["depth", "a", "b", "ends_sha256"])

    in_order = runs.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "run")
    found = in_order.mapInPandas(digest, "depth int, a long, b long, ends_sha256 string")
    return found.select("depth", F.struct("a", "b").alias("prefix"), "ends_sha256")
