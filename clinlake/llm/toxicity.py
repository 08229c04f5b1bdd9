"""Toxicity: maximum-scoring segments over word log-odds find toxic passages and their significance.

A word counts by itself and by its beginnings, since inflected forms share these. What is more
frequent in toxic texts has positive log-odds, shrunk by a Dirichlet prior; every other word costs
a little. The maximal segments of a text are its toxic passages. How often clean texts reach a
segment's score by chance follows an extreme-value law, which turns scores into evidence.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import run_hashes
from clinlake.session import ensure_checkpoint_dir

#: Labelled texts that a model is fitted on at most about; they are drawn evenly from all rows.
MAX_TRAINING_TEXTS = 10_000
SEED = 11
#: Lengths of word beginnings that count, beside the word as a whole.
STEMS = (4, 5, 6, 7, 8)
#: Strength of the prior: so many texts with the usual share of each word are added to either class.
PRIOR_TEXTS = 5.0
#: Likelihood-ratio statistic that a word has to reach; chance gives 15 to one word in 10,000.
LEAST_RATIO = 18.0
ORIGIN_RUN = 3
#: Words whose scores a worker remembers.
REMEMBERED = 500_000
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """``log_odds`` of words and of beginnings, written ``abcd*``; ``cost`` of every other word."""

    log_odds: dict[str, float]
    cost: float
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    intercept: float = -2.0
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def _word_score(self, word: str) -> float:
        units = [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]
        score = max(self.log_odds.get(unit, 0.0) for unit in units)
        if len(self._known) < REMEMBERED:
            self._known[word] = score
        return score

    def passages(self, words: list[str]) -> list[tuple[int, int, float]]:
        """All maximal segments: first word, last word and score, in one pass over the words."""
        found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, next lower
        known, total, seen = self._known, 0.0, 0
        for at, word in enumerate(words):
            score = known.get(word)
            if score is None:
                score = self._word_score(word)
            if not score:
                continue
            total -= self.cost * (at - seen)
            first, before, after, seen = at, total, total + score, at + 1
            total = after
            while True:
                lower = len(found) - 1
                while lower >= 0 and found[lower][2] >= before:
                    lower = found[lower][4]
                if lower < 0 or found[lower][3] >= after:
                    break
                first, before = found[lower][0], found[lower][2]
                del found[lower:]
            found.append((first, at, before, after, lower))
        return [(first, last, after - before) for first, last, before, after, _ in found]

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """How unlikely clean texts of this length are to hold such segments by chance, in nats."""
        expected = (math.log(self.rate * n_words) - self.decay * s for s in scores)
        return sum(-e for e in expected if e < 0)

    def judge(self, text: str | None) -> tuple[float, list[dict]]:
        """The probability that a text is toxic, and its passages that chance does not explain."""
        words = _WORD.findall(text.lower()) if text else []
        segments = self.passages(words)
        value = self.evidence(len(words), [s for _, _, s in segments]) if segments else 0.0
        score = 1 / (1 + math.exp(-min(max(self.intercept + self.slope * math.log1p(value), -30), 30)))
        return score, [{"first": first, "last": last, "score": s} for first, last, s in segments
                       if self.evidence(len(words), [s]) > 0]


def _beginnings(words: Column, length: int) -> Column:
    long_enough = F.filter(words, lambda word: F.length(word) >= length)
    return F.transform(long_enough, lambda word: F.concat(F.substring(word, 1, length), F.lit("*")))


def _units(words: Column) -> Column:
    return F.array_distinct(F.concat(words, *(_beginnings(words, n) for n in STEMS)))


def _weigh_words(labelled: DataFrame) -> ToxicityModel:
    words = labelled.select("toxic", F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")).alias("words"))
    runs = words.select("toxic", "words", run_hashes(F.col("words"), ORIGIN_RUN).alias("runs"))
    # Most copies and near copies of a text share its smallest hash, so that each group counts as about one text.
    origin = F.coalesce(F.array_min("runs"), F.xxhash64("words"))
    texts = runs.select("toxic", origin.alias("origin"), _units(F.col("words")).alias("units"))
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count_distinct("origin").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, 1.0)
    held = (texts.select("toxic", "origin", F.explode("units").alias("unit")).distinct().groupBy("unit")
            .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c")))
    prior = PRIOR_TEXTS * (F.col("t") + F.col("c")) / (toxic + clean)
    t, c = F.col("t") + prior, F.col("c") + prior
    odds = F.log(t / (toxic + PRIOR_TEXTS - t + 0.5)) - F.log(c / (clean + PRIOR_TEXTS - c + 0.5))
    surplus = lambda n, size: F.when(F.col(n) > 0, F.col(n) * F.log(
        F.col(n) * (toxic + clean) / ((F.col("t") + F.col("c")) * size))).otherwise(0.0)
    ratio = 2 * (surplus("t", toxic) + surplus("c", clean))
    weighed = held.select("unit", odds.alias("odds")).where((odds > 0) & (ratio > LEAST_RATIO))
    log_odds = {r.unit: r.odds for r in weighed.collect()}  # few of the words of a bounded sample
    return ToxicityModel(log_odds, 1.0)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull to zero that keeps separable data finite."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    pull = np.diag([0.05, 0.001])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + pull,
                               design.T @ (y - p) - pull @ weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def _calibrate(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Fits the chance law to the segments of clean texts and the probability to all labelled ones."""

    @F.pandas_udf("n_words long, scores array<double>")
    def segments(text: pd.Series) -> pd.DataFrame:
        words = [_WORD.findall(t.lower()) for t in text]
        return pd.DataFrame({"n_words": [len(w) for w in words],
                             "scores": [[s for _, _, s in model.passages(w)] for w in words]})

    rows = labelled.select("toxic", segments("text").alias("s")).select("toxic", "s.*").collect()  # a bounded sample
    clean = [s for r in rows if r.toxic == 0 for s in r.scores]
    n_words = sum(r.n_words for r in rows if r.toxic == 0)
    # Log-odds scores decay by 1 a nat in theory; the clean segments found correct this.
    model.decay = (len(clean) + 10) / (sum(clean) + 10)
    model.rate = (len(clean) + 1) / (n_words + 1)
    evidence = np.log1p([model.evidence(r.n_words, r.scores) if r.scores else 0.0 for r in rows])
    model.slope, model.intercept = _fit_logistic(evidence, np.array([r.toxic for r in rows], float))
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Fits a model to the ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic: 0 or 1).

    About ``max_texts`` labels are drawn at most, evenly from all. Only the texts of these are fetched,
    and saved, as the fit reads them several times. Rows without an id, text or label are left out. With
    one class only, every text gets the same low score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = max_texts / max(1, usable.count())
    sample = usable if share >= 1 else usable.where(F.rand(SEED) < share)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    drawn = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic").checkpoint()  # about max_texts ids
    model = _weigh_words(drawn)
    return _calibrate(model, drawn) if model.log_odds else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``passages`` in place of any columns so named.

    Passages are arrays of (first, last, score): places of words, from 0. Null and empty texts get
    the score of a text without any toxic word. Every row is judged by its text alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the training sample

    @F.pandas_udf("toxicity double, passages array<struct<first:int,last:int,score:double>>")
    def judged(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(t) for t in text], columns=["toxicity", "passages"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("toxicity", "passages")]
    return docs.select(*kept, judged("text").alias("found")).select(*kept, "found.toxicity", "found.passages")
