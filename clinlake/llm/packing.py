"""Best-fit packing of tokenised documents into training sequences, planned on a length histogram.

The plan places counts of pieces, not pieces: there are at most ``capacity`` lengths, so it stays
small however many documents there are. Pieces then take the planned places by their rank among
the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm.tokenizer import default_path, encoder
from clinlake.session import ensure_checkpoint_dir, small_batches

CAPACITY = 2048
SEPARATOR = 0


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document: its ids and a separator, cut only where they exceed a sequence."""

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py()), np.uint32(SEPARATOR)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_best_fit(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts: which ranks of a length go where.

    Returns (length, first_rank, planned, first_sequence, offset, stack): the pieces of that length
    with the ``planned`` ranks from first_rank on go to sequences from first_sequence on, ``stack``
    of them one behind the other in each, from the offset on. Sequences with the same room left are
    handled as runs, and a length adds two runs at most.
    """
    plan, runs, sequences = [], {capacity: []}, 0  # runs: room left -> [(first sequence, count)]

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            runs.setdefault(room, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = min((r for r, held in runs.items() if held and r >= length), default=capacity)
            stack = room // length
            if runs.get(room):
                first, count = runs[room].pop()
            else:
                first, count = sequences, -(-left // stack)
                sequences += count
            planned = min(left, count * stack)
            full, rest = divmod(planned, stack)
            plan.append((length, rank, planned, first, capacity - room, stack))
            leave(room - stack * length, first, full)
            leave(room - rest * length, first + full, int(rest > 0))
            leave(room, first + full + (rest > 0), count - full - (rest > 0))
            rank, left = rank + planned, left - planned
    return plan


def rank_within_length(pieces: DataFrame, parts: int) -> DataFrame:
    """Adds ``rank``, from 0 without gaps among the pieces of a length.

    A length may hold most pieces, so each is numbered in ``parts`` parts, which are then set
    one behind the other by their sizes.
    """
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skip"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (dealt.withColumn("own", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
            .withColumn("rank", F.col("own") + F.col("skip")).drop("part", "own", "skip"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Packs all ``docs`` (doc_id, text) into few sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start (its document's ids before it), length, ids_crc32,
    sequence_id, and offset, its place there. A document is its ids and a separator; null and empty
    texts are the separator alone. Only longer documents are cut. Repeated rows and null ids are
    packed as documents of their own; an empty table gives no rows.
    """
    spark: SparkSession = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # Tokenising is the costly step: its small result is kept for both the histogram and the join.
    with small_batches(spark):
        pieces = cut_into_pieces(docs, tokenizer_path or default_path(), capacity).checkpoint()
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    names = ["length", "first_rank", "planned", "first_sequence", "first_offset", "stack"]
    places = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(-1, len(names))
    plan = spark.createDataFrame(pa.table(list(places.T), names))  # an Arrow table needs no Python workers to be read
    ranked = rank_within_length(pieces, int(spark.conf.get("spark.sql.shuffle.partitions")))
    slot = F.col("rank") - F.col("first_rank")
    # The plan's size follows from the number of lengths, not from the documents.
    return ranked.join(F.broadcast(plan), "length").where((slot >= 0) & (slot < F.col("planned"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(slot / F.col("stack"))).alias("sequence_id"),
        (F.col("first_offset") + slot % F.col("stack") * F.col("length")).alias("offset"))
