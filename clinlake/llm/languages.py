"""Language identification with character models: interpolated Kneser-Ney, one model per language.

Texts are compared as runs of lower-cased letters with one gap between words. The grams of all
languages lie in one sorted array of 60-bit hashes for each order, beside a column of
log-probabilities per language, so that one binary search serves every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tokenizer import free_encoders

ORDER = 4
#: Labelled texts that are drawn evenly from all rows to fit a model on, about.
MAX_TRAINING_TEXTS = 20_000
#: Of a language with fewer among them, about so many are drawn, or all that there are.
LEAST_TEXTS_PER_LANGUAGE = 2_000
#: Languages with fewer labelled texts learn from all of them and reject none.
LEAST_TO_CALIBRATE = 20
SEED = 7
#: One labelled text in so many is kept from the counts, to calibrate the rejection with.
CALIBRATION_SHARE = 5
#: Share of texts like the labelled ones that the calibrated bound may reject.
REJECT_RATE = 0.0005
UNKNOWN = "und"
_BITS = 12
_SYMBOLS = 1 << _BITS
#: Characters that are scored at a time, about. Their arrays stay small in memory and near the processor.
_BLOCK = 100_000
#: A longer text is scored in slices of so many characters, which bounds a worker's memory for texts of any length.
_SLICE = 500_000
#: Rows of a batch whose texts are Python strings at the same time.
_ROWS = 500


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """For each code point its symbol: 0 for what is no letter, else the lower-cased letter in 12 bits."""
    letters = [i for i in range(0x32400) if chr(i).isalpha()]
    lower = np.array([ord(chr(i).lower()[0]) for i in letters], np.uint64)
    folded = (lower * np.uint64(2654435761) >> np.uint64(9)) % np.uint64(_SYMBOLS - 1) + np.uint64(1)
    table = np.zeros(0x110000, np.int16)
    table[letters] = np.where(lower < _SYMBOLS, lower, folded)
    return table


def _blocks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about ``_BLOCK`` characters with their places; a longer text comes in slices."""
    places, group, size = [], [], 0
    for place, text in enumerate(texts):
        for start in range(0, len(text or ""), _SLICE):
            part = text[start:start + _SLICE]
            places.append(place)
            group.append(part)
            size += len(part)
            if size >= _BLOCK:
                yield places, group
                places, group, size = [], [], 0
    if group:
        yield places, group


def _grams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at each symbol of ``texts``, and the text that it belongs to."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    symbols = _symbol_table()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)].astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    first = np.ones(len(symbols), bool)
    first[1:] = owner[1:] != owner[:-1]
    before = np.roll(symbols, 1)
    kept = (symbols > 0) | (~first & (before > 0))  # of a gap between words its first character stays
    symbols, owner = symbols[kept], owner[kept]
    starts = np.searchsorted(owner, np.arange(len(texts)))
    at = np.arange(len(symbols)) - starts[owner]
    grams = symbols.copy()
    for k in range(1, order):
        grams[k:] |= np.where(at[k:] >= k, symbols[:-k], 0) << (_BITS * k)
    return grams, owner


@dataclass(frozen=True)
class Level:
    """One order of a model: sorted grams with a row of log-probabilities, sorted contexts with back-off weights."""

    grams: np.ndarray
    log_probability: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


class LanguageModel:
    """Character models of several languages that share their arrays."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int = ORDER):
        """``counts``: for each language its distinct grams of the highest order and their numbers."""
        self.languages, self.order = sorted(counts), order
        by_order = {order: counts}
        for n in range(order - 1, 0, -1):  # lower orders count in how many contexts a gram continues
            by_order[n] = {lang: np.unique(grams & ((1 << _BITS * n) - 1), return_counts=True)
                           for lang, (grams, _) in by_order[n + 1].items()}
        width = len(self.languages)
        self.unigrams = np.full((_SYMBOLS, width), 1.0 / _SYMBOLS)
        self.levels: list[Level] = []
        for n in range(1, order + 1) if counts else ():
            self._add_level(n, by_order[n])
        self.levels.reverse()
        self.bound = np.full(width, np.inf)

    def _add_level(self, n: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        """Interpolates discounted counts of order ``n`` with the levels below, which are there already."""
        grams = np.unique(np.concatenate([g for g, _ in counts.values()]))
        contexts = np.unique(grams >> _BITS)
        own = np.zeros((len(grams), len(counts)))
        backoff = np.ones((len(contexts), len(counts)))
        for column, lang in enumerate(self.languages):
            keys, number = counts[lang]
            if not len(keys):
                continue
            ones, twos = np.sum(number == 1), np.sum(number == 2)
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            context = np.searchsorted(contexts, keys >> _BITS)
            total = np.bincount(context, number, len(contexts))
            distinct = np.bincount(context, minlength=len(contexts))
            own[np.searchsorted(grams, keys), column] = (number - discount) / total[context]
            seen = total > 0
            backoff[seen, column] = discount * distinct[seen] / total[seen]
        if n == 1:
            self.unigrams = self.unigrams * backoff[0]
            self.unigrams[grams] += own
            self.unigrams = np.log(self.unigrams)
            return
        lower = np.exp(self._score(grams & ((1 << _BITS * (n - 1)) - 1), self.levels[::-1]))
        probability = own + backoff[np.searchsorted(contexts, grams >> _BITS)] * lower
        self.levels.append(Level(grams, np.log(probability), contexts, np.log(backoff)))

    def _score(self, grams: np.ndarray, levels: list[Level]) -> np.ndarray:
        """Log-probability of each gram's last symbol after the others, a column per language."""
        out = np.zeros((len(grams), len(self.languages)))
        left = np.arange(len(grams))
        for depth, level in enumerate(levels):
            at, hit = _find(level.grams, grams)
            out[left[hit]] += level.log_probability[at[hit]]
            left, grams = left[~hit], grams[~hit]
            at, hit = _find(level.contexts, grams >> _BITS)
            out[left[hit]] += level.log_backoff[at[hit]]
            grams = grams & ((1 << _BITS * (len(levels) - depth)) - 1)
        out[left] += self.unigrams[grams]
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the nats per symbol by language, and its number of symbols (0: no letters)."""
        total = np.zeros((len(texts), len(self.languages)))
        symbols, letters = np.zeros(len(texts)), np.zeros(len(texts))
        for places, group in _blocks(texts):
            grams, owner = _grams(group, self.order)
            distinct, where = np.unique(grams, return_inverse=True)
            scores = self._score(distinct, self.levels)
            owner = np.asarray(places)[owner]
            for column in range(len(self.languages)):
                total[:, column] -= np.bincount(owner, scores[where, column], len(texts))
            symbols += np.bincount(owner, minlength=len(texts))
            letters += np.bincount(owner, (grams & (_SYMBOLS - 1)) > 0, len(texts))
        return total / np.maximum(symbols, 1)[:, None], np.where(letters > 0, symbols, 0)

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        """lang_pred, score, entropy and ``rejected`` for each text."""
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "entropy": 0.0, "rejected": True})
        entropy, symbols = self.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        odds = np.exp(-np.minimum((entropy - lowest[:, None]) * symbols[:, None], 700)).sum(axis=1)
        known = symbols > 0
        return pd.DataFrame({
            "lang_pred": np.where(known, np.array(self.languages, object)[best], UNKNOWN),
            "score": np.where(known, 1 / odds, 0.0), "entropy": np.where(known, lowest, 0.0),
            "rejected": ~known | (lowest > self.bound[best])})


def _count_grams(texts: DataFrame, order: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Distinct grams per language with their numbers, pre-aggregated in each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in batches:
            frame = batch.to_pandas()
            for lang, rows in frame.groupby("lang"):
                for _, group in _blocks(rows["text"].tolist()):
                    grams, number = np.unique(_grams(group, order)[0], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                           "gram": pa.array(grams), "n": pa.array(number)})

    counted = (texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram")
               .agg(F.sum("n").alias("n")).toPandas())  # as many as a bounded sample has distinct grams
    ordered = counted.sort_values(["lang", "gram"])
    return {lang: (rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))
            for lang, rows in ordered.groupby("lang")}


def fit_language_model(labelled: DataFrame, order: int = ORDER, max_texts: int = MAX_TRAINING_TEXTS,
                       reject_rate: float = REJECT_RATE) -> LanguageModel:
    """Fits a model to ``labelled`` (text, lang), on about ``max_texts`` rows drawn evenly from all.

    Languages that are rare among these get more, up to ``LEAST_TEXTS_PER_LANGUAGE`` texts each, so every
    labelled language has a model at any input size.

    Part of these rows calibrates, for each language, the cross-entropy beyond which a text is
    rejected: ``reject_rate`` of texts like them, with a margin for short ones. Rows without a text
    or language are left out; without any other rows the model knows no language.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    numbers = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not numbers:
        return LanguageModel({}, order)
    even = max_texts / max(1, sum(numbers.values()))
    shares = {lang: min(1.0, max(even, LEAST_TEXTS_PER_LANGUAGE / n)) for lang, n in numbers.items()}
    asides = {lang: share / CALIBRATION_SHARE if numbers[lang] >= LEAST_TO_CALIBRATE else 0.0 for lang, share in shares.items()}
    by_language = lambda values: F.create_map(*(F.lit(v) for pair in values.items() for v in pair)).cast(
        "map<string,double>")[F.col("lang")]
    drawn = usable.withColumn("place", F.rand(SEED)).where(F.col("place") < by_language(shares))
    aside = F.col("place") < by_language(asides)
    model = LanguageModel(_count_grams(drawn.where(~aside), order), order)
    if model.languages:
        scored = identify_languages(drawn.where(aside).select("text"), model)
        # Texts without a letter are left out below: Spark would judge all texts a second time to filter them here.
        bounds = scored.groupBy("lang_pred").agg(
            F.percentile_approx("entropy", 1 - reject_rate, 10_000).alias("high"),
            F.percentile_approx("entropy", 0.5).alias("middle")).collect()
        for row in bounds:  # half the usual spread again beyond the highest of the calibration texts
            if row.lang_pred != UNKNOWN:
                model.bound[model.languages.index(row.lang_pred)] = row.high + 0.5 * (row.high - row.middle) + 0.1
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score, entropy and ``rejected`` in place of any columns so named.

    The language is the one whose model gives ``text`` the lowest cross-entropy per character; score
    is its share among all languages. Null texts and texts without a letter get ``und`` and score 0.
    ``rejected`` marks these and texts unlike any that the model was calibrated on. Every row is
    judged by its text alone, so repeated rows get the same answer; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the training sample

    schema = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("entropy", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("lang_pred string, score double, entropy double, rejected boolean")
    def found(text: pa.Array) -> pa.Array:
        free_encoders()
        judged = [shared.value.identify(text.slice(start, _ROWS).to_pylist()) for start in range(0, max(len(text), 1), _ROWS)]
        return pa.RecordBatch.from_pandas(pd.concat(judged), schema, preserve_index=False).to_struct_array()

    names = ["lang_pred", "score", "entropy", "rejected"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*kept, found("text").alias("found")).select(*kept, *(F.col(f"found.{n}") for n in names))
