"""Hard negatives for embedding training: rows of another label that score almost as high as a positive.

Vectors are cut into segments, of which the mean and the deviation are stored. The product of two
means, plus or minus the product of the deviations, bounds what a segment adds to an inner product.
Coarse segments rule out most rows, finer ones more, and only what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.session import ensure_checkpoint_dir

#: Numbers of segments, from coarse to fine; vectors are padded with zeros to a multiple of the last.
SEGMENTS = (4, 16)
#: Components are scored as whole steps of this size.
SCALE = 256
#: Anchors and rows that are compared at a time.
ANCHORS_TOGETHER, ROWS_TOGETHER = 1024, 4096
#: Blocks of anchors that one task compares with its rows, one after the other.
ANCHOR_BLOCKS_PER_TASK = 64
#: Below this product of lengths every partial sum of an inner product is exact in floating point.
_EXACT = 2.0 ** 53
#: Squared length of a vector at most, so that percentages of its scores fit into 64 bits.
_LONGEST = 2.0 ** 56
_BLOCK = "ids binary, labels binary, vectors binary, summaries binary, bands binary"


def summarize(vectors: np.ndarray) -> np.ndarray:
    """For each number of segments the means and the deviations of a row's segments, scaled so that products add up."""
    parts = []
    for count in SEGMENTS:
        cut = vectors.reshape(len(vectors), count, -1)
        mean = cut.mean(axis=2)
        parts += [mean * np.sqrt(cut.shape[2]), np.sqrt(((cut - mean[:, :, None]) ** 2).sum(axis=2))]
    return np.hstack(parts).astype(np.float32)


def _pack(rows: DataFrame, size: int, most: int) -> DataFrame:
    """Blocks of up to ``most`` rows, each block one row of arrays. Rows too long for exact scores are left out."""
    width = -(-max(size, 1) // SEGMENTS[-1]) * SEGMENTS[-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), most):
                part = batch.slice(start, most)
                lists = part["embedding"]
                lengths = np.diff(lists.offsets.to_numpy())
                vectors = np.zeros((len(part), width))
                vectors[np.arange(width) < lengths[:, None]] = np.floor(lists.flatten().to_numpy() * SCALE)
                fits = (vectors ** 2).sum(axis=1) < _LONGEST
                if not fits.any():
                    continue
                vectors = vectors[fits]
                bands = np.array(part["bands"].to_pylist(), np.int64).reshape(len(part), -1)[fits]
                arrays = (part["vec_id"].to_numpy()[fits], part["label"].to_numpy()[fits], vectors.astype(np.int32),
                          summarize(vectors), bands)
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays],
                                                 names=["ids", "labels", "vectors", "summaries", "bands"])

    return rows.mapInArrow(pack, _BLOCK)


class _Block:
    def __init__(self, row: dict):
        self.ids, self.labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        n = len(self.ids)
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(n, -1)
        self.summaries = np.frombuffer(row["summaries"], np.float32).reshape(n, -1)
        self.bands = np.frombuffer(row["bands"], np.int64).reshape(n, -1)
        self.length = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1)).max(initial=0.0)


def score_bounds(one: np.ndarray, other: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest inner product that two blocks' summaries of one level allow."""
    start, count = 2 * sum(SEGMENTS[:level]), SEGMENTS[level]
    means, deviations = slice(start, start + count), slice(start + count, start + 2 * count)
    middle, spread = one[:, means] @ other[:, means].T, one[:, deviations] @ other[:, deviations].T
    return middle - spread, middle + spread


def _score(anchors: _Block, rows: _Block, wanted: np.ndarray, sift) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and exact score of each ``wanted`` pair that ``sift`` keeps at every level of the summaries."""
    columns = np.arange(len(rows.ids))
    slack = 1 + 1e-5 * anchors.length * rows.length  # the summaries are rounded
    for level in range(len(SEGMENTS)):
        low, high = score_bounds(anchors.summaries, rows.summaries[columns], level)
        wanted = wanted & sift(wanted, low - slack, high + slack)
        left = wanted.any(axis=0)
        columns, wanted = columns[left], wanted[:, left]
    kind = np.float64 if anchors.length * rows.length < _EXACT else np.int64
    scores = (anchors.vectors.astype(kind) @ rows.vectors[columns].astype(kind).T)
    at, column = np.nonzero(wanted & sift(wanted, scores, scores))
    return at, columns[column], scores[at, column].astype(np.int64)


def _keep_highest(count: int):
    """Keeps what may be among an anchor's ``count`` highest scores."""

    def sift(wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if wanted.shape[1] <= count:
            return wanted
        floor = np.partition(np.where(wanted, low, -np.inf), -count, axis=1)[:, -count]
        return high >= floor[:, None]

    return sift


def _positives(anchors: _Block, rows: _Block, count: int) -> list[np.ndarray]:
    wanted = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
    at, row, score = _score(anchors, rows, wanted, _keep_highest(count))
    return [anchors.ids[at], rows.ids[row], score]


def _negatives(anchors: _Block, rows: _Block, count: int) -> list[np.ndarray]:
    """For each anchor and band the highest scores in it; bands are (positive, its score, least, highest) in a row."""
    bands = anchors.bands.reshape(len(anchors.ids), -1, 4)
    least, highest = bands[:, :, 2].min(axis=1, keepdims=True), bands[:, :, 3].max(axis=1, keepdims=True)
    wanted = anchors.labels[:, None] != rows.labels
    at, row, score = _score(anchors, rows, wanted, lambda _, low, high: (high >= least) & (low <= highest))
    order = np.lexsort((rows.ids[row], -score, at))
    at, row, score = at[order], row[order], score[order]
    found = []
    for band in range(bands.shape[1]):
        positive, positive_score, low, high = bands[at, band].T
        inside = np.flatnonzero((score >= low) & (score <= high))
        owner = at[inside]
        place = np.arange(len(inside)) - np.searchsorted(owner, owner)
        kept = inside[place < count]
        found.append([anchors.ids[at[kept]], positive[kept], positive_score[kept], rows.ids[row[kept]], score[kept]])
    return [np.concatenate(parts) for parts in zip(*found)]


def _compare(anchors: DataFrame, rows: DataFrame, compare, schema: str, *arguments) -> DataFrame:
    """Applies ``compare`` to each block of the queries with each block of all rows."""
    renamed = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                block = _Block(row)
                anchor = _Block({c: row[f"anchor_{c}"] for c in ("ids", "labels", "vectors", "summaries", "bands")})
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in compare(anchor, block, *arguments)], names=names)

    return rows.crossJoin(renamed).mapInArrow(run, schema)


def _first(df: DataFrame, count: int, keys: list[str], score: str, tie: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The hard negatives of each anchor and positive of ``vectors`` (vec_id, embedding, label).

    Scores are inner products of the components in whole steps of 1/256, rounded down. An anchor's
    ``positives`` highest rows of its label are its positives; of the rows of other labels that score
    ``least_percent`` to ``most_percent`` percent of a positive, the ``negatives`` highest are returned:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Ties go to the
    smaller vec_id.

    The anchors are a set of queries, compared with all rows in blocks. Rows without an id, a label or a
    vector, with a component that is null or not finite, or longer than a million, take no part. Shorter vectors count as padded with zeros. Repeated rows count once; rows that
    repeat an id with another label or vector are rows of their own, but no partners of that id. Other
    columns are ignored. Without anchors or partners there are no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("is_anchor"))
    size, n_rows, n_anchors = usable.agg(F.max(F.size("embedding")), F.count(F.lit(1)), F.count_if("is_anchor")).first()
    size, groups = size or 1, -(-n_anchors // (ANCHORS_TOGETHER * ANCHOR_BLOCKS_PER_TASK)) or 1
    parts = min(-(-n_rows // ROWS_TOGETHER) or 1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    distinct = usable.withColumn("bands", F.array().cast("array<long>")).repartition(parts, "vec_id").distinct()
    rows = _pack(distinct, size, ROWS_TOGETHER).checkpoint()
    anchors = distinct.where("is_anchor").coalesce(groups).checkpoint()
    found = _compare(_pack(anchors, size, ANCHORS_TOGETHER).checkpoint(), rows, _positives,
                     "anchor_id long, positive_id long, score long", positives)
    best = _first(found, positives, ["anchor_id"], "score", "positive_id")

    rounded_up, rounded_down = f"score * {least_percent} + 99", f"score * {most_percent}"
    bounds = [F.expr(f"({x} - pmod({x}, 100)) div 100") for x in (f"({rounded_up})", f"({rounded_down})")]
    bands = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set(F.array("positive_id", "score", *bounds)).alias("found"))
    nothing = F.array(*(F.lit(x).cast("long") for x in (-1, 0, 1, 0)))  # no score is at least 1 and at most 0
    padded = F.flatten(F.concat("found", F.array_repeat(nothing, F.lit(positives) - F.size("found"))))
    searched = anchors.drop("bands").join(bands, "vec_id").withColumn("bands", padded).coalesce(groups)
    hard = _compare(_pack(searched, size, ANCHORS_TOGETHER).checkpoint(), rows, _negatives,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", negatives)
    ranked = _first(hard, negatives, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
