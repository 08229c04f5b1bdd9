"""Benchmark decontamination: winnowed fingerprints find shared spans, which are then extended.

Of the hashes of ``GRAM`` neighbouring words, each window of ``SPAN - GRAM + 1`` hashes keeps its
smallest. Two texts that share ``SPAN`` words share such a window and so a kept hash: no shared
span of that length is missed, while only about two hashes in seven are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.text import NON_WORD, lower_ascii, row_key, run_hashes, split_words
from clinlake.session import ensure_checkpoint_dir

SPAN = 10
GRAM = 5
_REACH = SPAN - GRAM


def _words(text: Column) -> Column:
    return split_words(lower_ascii(text), NON_WORD)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The kept hashes of ``texts`` (keys, ``words``): keys, ``print``, ``at`` and ``around``.

    ``around`` holds the hashes of the windows of ``SPAN`` words that contain the kept run, from
    the latest start to the earliest, with null where the text has no such window.
    """
    grams, spans = F.col("grams"), F.col("spans")
    hashed = texts.select(*keys, run_hashes(F.col("words"), GRAM).alias("grams"))
    windowed = hashed.select(*keys, "grams", F.transform(
        F.slice(grams, 1, F.greatest(F.size(grams) - _REACH, F.lit(0))),
        lambda gram, i: F.xxhash64(gram, F.get(grams, i + _REACH))).alias("spans"))
    near = lambda i: F.slice(grams, i + 1, _REACH + 1)
    smallest = F.array_distinct(F.transform(
        spans, lambda _, i: i + F.array_position(near(i), F.array_min(near(i))).cast("int") - 1))
    found = F.transform(smallest, lambda p: F.struct(
        F.get(grams, p).alias("print"), p.alias("at"),
        F.array(*(F.get(spans, p - k) for k in range(_REACH + 1))).alias("around")))
    return windowed.select(*keys, F.explode(found).alias("found")).select(*keys, "found.*")


def find_shared_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document holds a window of a benchmark item.

    Takes ``docs`` (doc_id, row_key, words) and ``benchmark`` (item_id, words); returns doc_id,
    row_key, item_id, ``first`` (the word where the span starts) and ``length``. An item of fewer
    than ``SPAN`` words is one window of its own length; runs of just these lengths are compared.
    """
    keys = ["doc_id", "row_key"]
    long_items = benchmark.where(F.size("words") >= SPAN)
    theirs = fingerprints(long_items, ["item_id"]).select(
        "item_id", "print", F.col("around").alias("item_around")).distinct()
    ours = fingerprints(docs.where(F.size("words") >= SPAN), keys)
    both = ours.join(theirs, "print")
    extended = both.select(*keys, "item_id", F.explode(F.array_compact(F.array(*(
        F.when(F.get("around", F.lit(k)) == F.get("item_around", F.lit(k)), F.col("at") - k)
        for k in range(_REACH + 1))))).alias("first"), F.lit(SPAN).alias("length"))
    short = benchmark.where(F.size("words").between(1, SPAN - 1)).select(
        "item_id", F.size("words").alias("length"), F.xxhash64("words").alias("print")).distinct()
    lengths = sorted(r.length for r in short.select("length").distinct().collect())  # SPAN - 1 at most
    for length in lengths:
        runs = F.transform(F.slice("words", 1, F.size("words") - (length - 1)),
                           lambda _, i: F.xxhash64(F.slice("words", i + 1, length)))
        places = docs.where(F.size("words") >= length).select(*keys, F.posexplode(runs).alias("first", "print"))
        extended = extended.union(
            places.join(short.where(F.col("length") == length), "print")
            .select(*keys, "item_id", "first", "length"))
    return extended.distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): how many of its words a benchmark text holds.

    ``n_hit`` counts the words inside any window of ``SPAN`` neighbouring words that also occurs in
    ``benchmark`` (item_id, text); ``item_ids`` lists the items concerned, sorted as strings, and
    ``contaminated`` says whether there are any hits. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lower-cased. Null texts have no words; a null item id counts
    as a hit but is not listed. Rows that repeat an id and text get the same answer each.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words"))
    texts = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
                        _words(F.col("text")).alias("words"))
    ensure_checkpoint_dir(docs.sparkSession)
    spans = find_shared_spans(texts, items).checkpoint()  # read twice, and far smaller than the texts
    keys = ["doc_id", "row_key"]
    before = Window.partitionBy(*keys).orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    places = spans.groupBy(*keys, "first").agg(F.max(F.col("first") + F.col("length")).alias("end"))
    new = F.greatest(F.col("end") - F.greatest("first", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hits = places.select(*keys, new.alias("new")).groupBy(*keys).agg(F.sum("new").alias("n_hit"))
    named = spans.groupBy(*keys).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    found = hits.join(named, (hits.doc_id.eqNullSafe(named.doc_id)) & (hits.row_key == named.row_key)).select(
        hits.doc_id.alias("hit_id"), hits.row_key.alias("hit_key"), "n_hit", "item_ids")
    counted = texts.select("doc_id", "row_key", F.size("words").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("row_key") == F.col("hit_key")),
                        "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), (n_hit > 0).alias("contaminated"))
