"""Near-duplicate texts by MinHash: bands propose pairs, odd sketches sift them, whole sets decide.

A text is its set of word runs. Equal sets are one node from the start, and the members of a band's
bucket are first compared with a few of them only, so a group of thousands of copies costs a few rows
for each. Only where a bucket still holds several groups after that, their members are compared: in
blocks, to which each set is sent once and not once for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import lower_ascii, run_hashes, split_words
from clinlake.operators.components import connected_components
from clinlake.session import cut_lineage

RUN = 5
SIMILARITY_PERCENT = 80
#: Samples in a band at most. Sets of similarity 0.8 share one of 32 bands of 5, but for 3 pairs in a million.
ROWS = 5
#: Share of the pairs at the threshold that may have no band in common.
MISSED = 3.1e-6
#: Samples behind a sketch; the bands take the first of them.
SAMPLES = 640
SKETCH_BITS = 2048
#: The sketch estimate below which a pair is passed over if the threshold is 0.8, about five standard errors away.
SIFTED_BELOW = 0.72
_ONE = np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Members of a bucket that all others are compared with first. A text that misses one often meets another.
HUBS = 4
#: Hashes that a worker holds at a time, so that they stay in its cache.
_BLOCK = 1 << 16
#: Hashes of a bucket's sets that are compared in one task, about; each set counts with its sketch.
CELL_HASHES = 1 << 20


def _multipliers() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + _ONE


def minhash(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of ``SAMPLES`` minima for each set; sets lie one behind the other and none is empty."""
    out = np.empty((len(starts), SAMPLES), np.uint64)
    for k, factor in enumerate(_multipliers()):
        out[:, k] = np.minimum.reduceat(hashes * factor, starts)
    return out


def plan_bands(similarity: float) -> tuple[int, int]:
    """How many bands of how many samples find sets of this similarity or more."""
    for rows in range(ROWS, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-similarity ** rows))
        if bands * rows <= SAMPLES:
            return bands, rows
    raise ValueError(f"{SAMPLES} samples are too few to find sets of similarity {similarity}")


def _standard_error(similarity: float) -> float:
    """Of the estimate from two sketches: the samples' part and that of the bits."""
    fallen = 2 * SAMPLES * (1 - similarity)
    even = math.exp(-2 * fallen / SKETCH_BITS)
    bits = SKETCH_BITS * (1 - even ** 2) / 4 - even ** 2 * fallen
    return math.sqrt(similarity * (1 - similarity) / SAMPLES + bits / (2 * SAMPLES * even) ** 2)


def sifted_below(similarity: float) -> float:
    """``SIFTED_BELOW`` moved to another threshold, as many standard errors away from it."""
    return similarity - (0.8 - SIFTED_BELOW) * _standard_error(similarity) / _standard_error(0.8)


def band_keys(samples: np.ndarray, count: int, rows: int) -> np.ndarray:
    """One hash per band of each row; equal only where all samples of the same band are."""
    keys = np.arange(count, dtype=np.uint64) * _MIX + np.zeros((len(samples), 1), np.uint64)
    for row in samples[:, :count * rows].reshape(-1, count, rows).transpose(2, 0, 1):
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Folds each row's samples into a bitmap that keeps the parity of how many fell on each bit."""
    place = (samples + np.arange(SAMPLES, dtype=np.uint64) * _MIX) * _MIX % np.uint64((1 << 61) - 1) % np.uint64(SKETCH_BITS)
    place = place.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    fallen = np.bincount(place.ravel(), minlength=len(samples) * SKETCH_BITS).reshape(-1, SKETCH_BITS)
    return np.packbits((fallen & 1).astype(np.uint8), axis=1).view(np.uint64)


def _blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of sets with about ``_BLOCK`` hashes together."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK, "right")) - 1)
        yield first, last
        first = last


def _sign(sets: DataFrame, count: int, rows: int) -> DataFrame:
    """The ``digest``, ``count`` ``bands``, ``sketch`` and ``size`` of each set of ``sets`` (doc_id, shingles) that isn't empty.

    Equal sets have equal digests whatever the order of their hashes: the sums of these and of their squares.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch["shingles"]), 0))
            column = batch["shingles"]
            offsets = column.offsets.to_numpy().astype(np.int64)
            hashes = column.values.to_numpy().view(np.uint64)
            digests = np.empty((len(batch), 2), np.uint64)
            bands = np.empty((len(batch), count), np.uint64)
            sketches = np.empty((len(batch), SKETCH_BITS // 64), np.uint64)
            for first, last in _blocks(offsets):
                own, starts = hashes[offsets[first]:offsets[last]], offsets[first:last] - offsets[first]
                digests[first:last] = np.column_stack([np.add.reduceat(own, starts), np.add.reduceat(own * own, starts)])
                samples = minhash(own, starts)
                bands[first:last], sketches[first:last] = band_keys(samples, count, rows), odd_sketches(samples)
            lists = [pa.ListArray.from_arrays(
                pa.array(np.arange(len(batch) + 1, dtype=np.int32) * part.shape[1]),
                pa.array(part.view(np.int64).ravel())) for part in (digests, bands, sketches)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists, pc.list_value_length(column)],
                                             names=["doc_id", "digest", "bands", "sketch", "size"])

    return sets.mapInArrow(sign, "doc_id long, digest array<long>, bands array<long>, sketch array<long>, size int")


def shingle_sets(docs: DataFrame, run: int) -> DataFrame:
    """doc_id and ``shingles``, the distinct hashes of all runs of ``run`` words; a shorter text is one run."""
    words = docs.select("doc_id", split_words(lower_ascii(F.col("text"))).alias("words"))
    whole = F.when(F.size("words") > 0, F.array(F.xxhash64("words"))).otherwise(F.array().cast("array<long>"))
    return words.select("doc_id", F.when(F.size("words") < run, whole).otherwise(
        F.array_distinct(run_hashes(F.col("words"), run))).alias("shingles"))


def _estimate(one: Column, other: Column) -> Column:
    """The similarity that two odd sketches suggest, from the share of their bits that differ."""
    words = range(SKETCH_BITS // 64)
    differing = sum((F.bit_count(F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))) for k in words), F.lit(0))
    left = F.greatest(1 - 2 * differing / SKETCH_BITS, F.lit(1e-9))
    return 1 + F.log(left) * SKETCH_BITS / (4 * SAMPLES)


def _confirm(pairs: DataFrame, docs: DataFrame, run: int, percent: int) -> DataFrame:
    """The ``pairs`` (src, dst) whose whole sets are similar enough."""
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    sets = shingle_sets(docs.join(ids, "doc_id", "left_semi"), run)
    left = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(left, "src").join(right, "dst")
            .select("src", "dst", common.alias("common"), (F.size("a") + F.size("b")).alias("sizes"))
            .where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("src", "dst"))


def _sift(pairs: DataFrame, signed: DataFrame, below: float) -> DataFrame:
    sketches = signed.select(F.col("node").alias("src"), F.col("sketch").alias("a"))
    others = signed.select(F.col("node").alias("dst"), F.col("sketch").alias("b"))
    return (pairs.join(sketches, "src").join(others, "dst")
            .where(_estimate(F.col("a"), F.col("b")) >= below).select("src", "dst"))


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, one behind the other, and where each list starts and ends."""
    lengths = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(lengths)])


def link_groups(cell: pa.Table, percent: int, below: float) -> pa.Table:
    """Links (src, dst) that join all groups of a cell (node, group, sketch, shingles) which similar sets connect.

    Sketches sift the members of other groups, whole sets decide. Groups merge on the way, so there are
    fewer links than groups however many members are alike.
    """
    nodes, group = cell["node"].to_numpy(), np.unique(cell["group"].to_numpy(), return_inverse=True)[1]
    sketches = _lists(cell["sketch"])[0].reshape(len(nodes), -1)
    hashes, ends = _lists(cell["shingles"])
    words, codes = np.unique(hashes, return_inverse=True)
    sizes, held = np.diff(ends), np.zeros(len(words), bool)
    links = []
    # a pair across groups has a member outside the largest one
    for one in np.flatnonzero(group != np.bincount(group).argmax()):
        smaller, larger = np.minimum(sizes, sizes[one]), np.maximum(sizes, sizes[one])
        near = np.flatnonzero((group != group[one]) & (smaller > 0) & (100 * smaller >= percent * larger))
        differing = np.bitwise_count(sketches[near] ^ sketches[one]).sum(axis=1, dtype=np.int64)
        near = near[1 + np.log(np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9)) * SKETCH_BITS / (4 * SAMPLES) >= below]
        if not len(near):
            continue
        own = codes[ends[one]:ends[one + 1]]
        held[own] = True
        starts = np.cumsum(sizes[near]) - sizes[near]
        places = np.arange(sizes[near].sum()) + np.repeat(ends[near] - starts, sizes[near])
        common = np.add.reduceat(held[codes[places]], starts, dtype=np.int64)
        held[own] = False
        linked = near[100 * common >= percent * (sizes[near] + sizes[one] - common)]
        merged, firsts = np.unique(group[linked], return_index=True)
        links += [(nodes[one], nodes[other]) for other in linked[firsts]]
        group[np.isin(group, merged)] = group[one]
    src, dst = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"src": src, "dst": dst})


def _deal_cells(grouped: DataFrame) -> DataFrame:
    """(bucket, one, other, node, group): the cells in which members of different groups of a bucket meet.

    ``grouped`` has bucket, node, group and size. The largest group of a bucket and the rest of it are cut
    into blocks of about ``CELL_HASHES``. Each block of the rest meets all other blocks, and those of the
    largest group don't meet each other. Of buckets with the same members, one is dealt.
    """
    member = lambda seed: F.sum(F.xxhash64("node", F.lit(seed)).cast("decimal(38,0)"))
    groups = grouped.groupBy("bucket", "group").agg(
        F.sum(F.col("size") + SKETCH_BITS // 64).alias("cost"), member(0).alias("a"), member(1).alias("b"))
    mixed = groups.groupBy("bucket").agg(
        F.max(F.struct("cost", "group")).alias("main"), F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("groups"),
        F.sum("a").alias("a"), F.sum("b").alias("b")).where(F.col("groups") > 1)
    blocks = lambda cost: F.ceil(cost / CELL_HASHES)
    dealt = mixed.groupBy("a", "b").agg(F.min(F.struct("bucket", "main", "cost")).alias("first")).select(
        "first.bucket", F.col("first.main.group").alias("main"), blocks(F.col("first.main.cost")).alias("n_main"),
        blocks(F.col("first.cost") - F.col("first.main.cost")).alias("n_rest"))
    of_main, last = F.col("group") == F.col("main"), F.col("n_main") + F.col("n_rest") - 1
    hashed = F.xxhash64("node", "bucket")
    placed = grouped.join(dealt, "bucket").select(
        "bucket", "node", "group", "n_main", last.alias("last"), of_main.alias("of_main"),
        F.when(of_main, F.pmod(hashed, "n_main")).otherwise(F.col("n_main") + F.pmod(hashed, "n_rest")).alias("block"))
    met = F.when(F.col("of_main"), F.sequence("n_main", "last")).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), "last"), F.col("block")))
    return placed.select("bucket", "node", "group", "block", F.explode(met).alias("met")).select(
        "bucket", F.least("block", "met").alias("one"), F.greatest("block", "met").alias("other"), "node", "group")


def _link_across(grouped: DataFrame, signed: DataFrame, docs: DataFrame, run: int, percent: int, below: float) -> DataFrame:
    """Links (src, dst) between similar sets of different groups that share a bucket."""
    cells = cut_lineage(_deal_cells(grouped))
    sets = shingle_sets(docs.join(cells.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), run)
    members = cells.join(signed.select("node", "sketch").join(sets.withColumnRenamed("doc_id", "node"), "node"), "node")
    return members.groupBy("bucket", "one", "other").applyInArrow(
        lambda cell: link_groups(cell, percent, below), "src long, dst long")


def group_near_duplicates(docs: DataFrame, run: int = RUN, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of each row of ``docs`` (doc_id, text): n_shingles, component_id and ``kept``.

    Two texts are linked when their sets of runs of ``run`` words share ``percent`` percent of their
    union; linked texts form a group, named after its smallest doc_id, whose row is ``kept``. Words
    are split at white space, with A to Z lower-cased. Texts without words are linked with nothing.
    Rows that repeat an id count as one document with the links of all. Rows without an id are
    compared with none: their component_id is null and they are kept. A ``percent`` below 2 is refused.
    """
    if percent < 2:
        raise ValueError("percent has to be 2 or more")
    threshold = min(percent, SIMILARITY_PERCENT) / 100
    below = sifted_below(threshold)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = shingle_sets(docs, run)
    signed = cut_lineage(_sign(sets.where(F.col("doc_id").isNotNull()), *plan_bands(threshold)))
    nodes = signed.groupBy("digest").agg(F.min("doc_id").alias("node"))
    named = signed.join(nodes, "digest")
    first = cut_lineage(named.where(F.col("doc_id") == F.col("node")).select("node", "bands", "sketch", "size"))
    copies = named.where(F.col("doc_id") != F.col("node")).select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))

    buckets = first.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where(
        F.col("low") < F.col("high")).select("bucket")
    members = cut_lineage(buckets.join(shared, "bucket"))  # most buckets hold one text and end here
    hubs = members.groupBy("bucket").agg(F.array_distinct(F.array(
        *(F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(HUBS)))).alias("hubs"))
    held = members.join(hubs, "bucket")
    stars = held.select("node", F.explode("hubs").alias("hub")).where(F.col("node") != F.col("hub")).select(
        F.least("node", "hub").alias("src"), F.greatest("node", "hub").alias("dst")).distinct()
    linked = cut_lineage(_confirm(_sift(stars, first, below), docs, run, percent))
    groups = connected_components(linked)

    sizes = first.select("node", "size").groupBy("node").agg(F.max("size").alias("size"))
    grouped = members.join(groups, "node", "left").join(sizes, "node").select(
        "bucket", "node", F.coalesce("component", "node").alias("group"), "size")
    links = linked.union(_link_across(grouped, first, docs, run, percent, below)).union(copies)
    components = connected_components(links)
    found = sets.select("doc_id", F.size("shingles").cast("long").alias("n_shingles")).join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
