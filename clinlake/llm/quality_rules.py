"""Quality rules: a table of thresholds compiled into one projection over whole texts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import split_words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for", "on", "as",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht",
    "le", "la", "les", "de", "des", "et", "un", "une", "en", "que", "pour", "dans", "est",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "para",
)
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A text passes while the measure lies between the two bounds, which are included."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("word_length", "mean_word_length", low=2.0, high=15.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_share", low=0.02),
    Rule("letters", "letter_word_share", low=0.7),
    Rule("repeated_lines", "repeated_line_share", high=0.3),
    Rule("ellipsis_lines", "ellipsis_line_share", high=0.3),
    Rule("bullet_lines", "bullet_line_share", high=0.9),
)


def _repeated_words(words: Column, runs: Column) -> Column:
    """How many words lie in a run that occurs twice or more; ``runs`` holds sorted (hash, position)."""
    same = lambda run, i: F.coalesce(run.hash == F.get(runs, i).hash, F.lit(False))
    starts = F.array_sort(F.transform(
        F.filter(runs, lambda run, i: same(run, i - 1) | same(run, i + 1)), lambda run: run.at))
    covered = F.array_union(F.array_union(starts, F.transform(starts, lambda at: at + 1)),
                            F.transform(starts, lambda at: at + 2))
    return F.size(covered)


def measure(docs: DataFrame) -> DataFrame:
    """The counts and ratios of each text: one row for each row of ``docs``.

    Runs of three words are told apart by 64-bit hashes. Null and empty texts have no words, and
    every count and ratio of theirs is 0.
    """
    words, lines, runs = F.col("words"), F.col("lines"), F.col("runs")
    whole = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    split = whole.select(
        "doc_id", "text", split_words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^ \t-\r]"))).alias("lines"))
    hashed = split.withColumn("runs", F.array_sort(F.slice(
        F.transform(words, lambda word, i: F.struct(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))),
        1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0)))))
    counts = hashed.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words, runs).cast("long").alias("n_repeat_words"),
        F.size(lines).alias("n_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        F.size(F.filter(words, lambda w: F.regexp_like(w, F.lit(r"\p{L}")))).alias("n_letter_words"),
        F.size(F.filter(lines, lambda l: F.regexp_like(l, F.lit(r"(\.\.\.|…)[ \t-\r]*$")))).alias("n_ellipsis_lines"),
        F.size(F.filter(lines, lambda l: F.regexp_like(l, F.lit(r"^[ \t-\r]*[-*•‣]")))).alias("n_bullet_lines"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.select(
        "*", share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_letter_words", "n_words").alias("letter_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_ellipsis_lines", "n_lines").alias("ellipsis_line_share"),
        share("n_bullet_lines", "n_lines").alias("bullet_line_share"))


def broken_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one expression: the names of the rules that a measured text breaks."""
    return F.array_compact(F.array(*(
        F.when(~F.col(r.measure).between(r.low, r.high), F.lit(r.name)) for r in rules)))


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                        max_repeat_percent: int = 50) -> DataFrame:
    """Judges every text of ``docs`` (doc_id, text): its counts, ``base_failed``, ``broken`` and ``kept``.

    A text fails the base when it has under ``min_words`` words or over ``max_repeat_percent`` of
    them lie in repeated runs of three; it is kept when it passes the base and breaks no rule.
    Null and empty texts fail the base. Repeated rows and null ids get a row each; other columns
    are not read. All of it is one projection: no shuffle, and no state beyond a row.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = measure(docs).select("*", failed.alias("base_failed"), broken_rules(rules).alias("broken"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"), "broken",
        "mean_word_length", "symbols_per_word", "stop_word_share", "letter_word_share", "repeated_line_share")
