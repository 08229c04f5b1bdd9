"""Column expressions for words, runs of words and row identity, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words for shingles and quality rules: space and the control characters tab to return.
WHITESPACE = r"[ \t-\r]+"
#: What separates words for benchmark matching: every ASCII character that is no letter or digit.
NON_WORD = r"[\x00-/:-`{-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def split_words(text: Column, separator: str = WHITESPACE) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def run_hashes(words: Column, length: int) -> Column:
    """A 64-bit hash of each run of ``length`` neighbouring words, by the run's first word.

    ``words`` has to be a column of its own, not an expression, since every run reads it.
    Fewer words than ``length`` have no run.
    """
    runs = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, length))))
    return F.slice(runs, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))


def row_key(doc_id: Column, text: Column) -> Column:
    """With the id, tells rows apart where an id is null or repeated with another text."""
    return F.xxhash64(doc_id, text)
