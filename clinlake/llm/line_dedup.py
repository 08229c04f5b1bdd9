"""Line deduplication: passages of three or more lines that occurred before are removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.session import ensure_checkpoint_dir, new_run_id

WINDOW = 3
#: Passages of fewer characters are common turns of phrase. Each line counts with one character of white space.
MIN_CHARS = 40
#: Bits of a window's place that hold its number of lines; those above hold its first line.
_SIZE_BITS = 5
_LAST = (1 << 63) - 1


def split_lines(text: Column) -> Column:
    """The lines of a text with the white space behind them; joined, they give the text again.

    A clause counts as a line, so that a passage is found in the middle of a paragraph too.
    """
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n|[.!?,;:] )(?=\S)")


def _document(doc_id: Column) -> Column:
    """Documents in their order; those without an id come last."""
    return F.coalesce(doc_id.cast("long"), F.lit(_LAST))


def _text_key(text: Column) -> Column:
    """Tells texts apart that share an id; its lower half is free for the place of a line."""
    return F.shiftleft(F.hash(text).cast("long"), 32)


def _grow(hash_: Column, chars: Column, others: Column) -> Column:
    """Adds as many of the lines ``others`` to a window as bring it to ``MIN_CHARS``: its ``hash``, ``chars`` and ``size``."""
    start = F.struct(hash_.alias("hash"), chars.alias("chars"), F.lit(WINDOW).alias("size"))
    return F.aggregate(others, start, lambda grown, line: F.when(grown.chars < MIN_CHARS, F.struct(
        F.xxhash64(grown.hash, line.hash).alias("hash"), (grown.chars + line.chars).alias("chars"),
        (grown["size"] + 1).alias("size"))).otherwise(grown))


def hash_windows(docs: DataFrame) -> DataFrame:
    """One row for each window of neighbouring lines: ``hash``, ``doc`` and ``place``, the text's key, first line and size.

    A window has three lines. Where these are shorter than ``MIN_CHARS``, two windows take its place: one
    grows to the right and one to the left until they are long enough. So each line of a passage that is
    long enough lies in a window within the passage, however short its lines are.
    """
    lines = docs.select(_document(F.col("doc_id")).alias("doc"), _text_key(F.col("text")).alias("key"),
                        split_lines(F.col("text")).alias("lines"))
    trimmed = lambda line: F.btrim(line, F.lit(" \t\r\n"))
    hashed = lines.select("doc", "key", F.transform("lines", lambda line: F.struct(
        F.xxhash64(trimmed(line)).alias("hash"), (F.length(trimmed(line)) + 1).alias("chars"))).alias("lines"))
    at = lambda i, k: F.get("lines", i + k)
    window = lambda hash_, first, size: F.struct(
        hash_.alias("hash"), (F.shiftleft(first.cast("long"), _SIZE_BITS) + size).alias("place"))

    def find(first: Column, i: Column) -> Column:
        second, last = at(i, 1), at(i, 2)
        chars = first.chars + second.chars + last.chars
        missing = F.shiftright(MIN_CHARS + 1 - chars, 1)  # lines at most, as each has two characters or more
        right = _grow(F.xxhash64(first.hash, second.hash, last.hash), chars, F.slice("lines", i + WINDOW + 1, missing))
        left = _grow(F.xxhash64(last.hash, second.hash, first.hash, F.lit("left")), chars,
                     F.reverse(F.slice("lines", F.greatest(i - missing, F.lit(0)) + 1, F.least(i, missing))))
        # "left" in the hash keeps a list from matching its reverse. A window that is long enough without its last
        # line is new; any other is found by growing to the right from its first line.
        return F.when(chars >= MIN_CHARS, F.array(window(F.xxhash64(first.hash, second.hash, last.hash), i, F.lit(WINDOW)))
                      ).otherwise(F.concat(
            F.transform(F.array(right), lambda w: F.when(w.chars >= MIN_CHARS, window(w.hash, i, w["size"]))),
            F.transform(F.array(left), lambda w: F.when(
                w.chars - last.chars >= MIN_CHARS, window(w.hash, i + WINDOW - w["size"], w["size"])))))

    windows = F.flatten(F.transform(F.slice("lines", 1, F.greatest(F.size("lines") - (WINDOW - 1), F.lit(0))), find))
    return (hashed.select("doc", "key", F.explode(windows).alias("window")).where(F.col("window").isNotNull())
            .select("window.hash", "doc", F.col("key").bitwiseOR(F.col("window.place")).alias("place")))


def find_repeated_windows(windows: DataFrame) -> DataFrame:
    """doc, key and ``found``, first line and size, of the windows that occurred before, in the order of documents and lines.

    Counting is pre-aggregated, and only windows that occur twice go on, so a passage that a third
    of all documents share costs one row in each of them.
    """
    repeated = windows.groupBy("hash").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).where(
        F.col("n") > 1).select("hash", "first")
    within = Window.partitionBy("hash", "doc").orderBy("place")
    later = windows.join(repeated, "hash").withColumn("rank", F.rank().over(within)).where(
        (F.col("doc") > F.col("first")) | (F.col("rank") > 1))
    window = F.col("place").bitwiseAND(F.lit((1 << 32) - 1))
    return later.groupBy("doc", (F.col("place") - window).alias("key")).agg(F.collect_set(window).alias("found"))


def _without_covered(parts: Column) -> Column:
    """The text of the ``lines`` whose places aren't ``covered``, and how many others there are."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts.lines) - 1), parts.covered)
    return F.struct(F.array_join(F.transform(kept, lambda i: F.get(parts.lines, i)), "").alias("text"),
                    (F.size(parts.lines) - F.size(kept)).alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_lines`` (long) beside it.

    A passage is three or more neighbouring lines that occurred before in the order of doc_id and
    place, ``MIN_CHARS`` long together. Overlapping windows merge, so the whole passage goes. The first occurrence of any line is
    never removed, so no line is lost from the corpus. Texts of fewer than three lines and null texts
    stay as they are. Rows that repeat an id and text count as one document and keep the same lines
    each. ``n_chars`` is brought up to date where it exists; other columns are returned as they are.
    """
    spark = docs.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{new_run_id('windows')}"
    hash_windows(docs).write.parquet(path)  # read twice: hashing all lines again costs more than this table
    found = find_repeated_windows(spark.read.parquet(path))
    whole = docs.select(F.struct("*").alias("row"))
    doc, key = _document(F.col("row.doc_id")), _text_key(F.col("row.text"))
    first, size = lambda w: F.shiftright(w, _SIZE_BITS).cast("int"), lambda w: (w % (1 << _SIZE_BITS)).cast("int")
    covered = F.flatten(F.transform("found", lambda w: F.sequence(first(w), first(w) + size(w) - 1)))
    parts = F.struct(split_lines(F.col("row.text")).alias("lines"), covered.alias("covered"))
    # Bound to a lambda's variable, the lines are split once a text. As a column they would be split again for
    # each line if a caller filters the result, since the optimizer copies columns into such a filter.
    cut = F.get(F.transform(F.array(parts), _without_covered), F.lit(0))
    cleaned = whole.join(found, (doc == F.col("doc")) & (key == F.col("key")), "left").select(
        "row", F.when(F.col("found").isNotNull(), cut).alias("cut")).select(
        "row", F.coalesce("cut.text", "row.text").alias("text"), F.coalesce("cut.removed", F.lit(0)).alias("removed"))
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(
        *(columns.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns if c != "removed_lines"),
        F.col("removed").cast("long").alias("removed_lines"))
