"""Log-probabilities of texts under a word model of the corpus, by a weighted automaton with back-off.

Each word that the corpus holds is a state. Its arcs are the words seen behind it; any other word
takes the failure arc to the root, whose arcs know single words only. The automaton of a large corpus
fits into no worker, so each block of texts asks for the counts of its own words and pairs of words,
builds the part of the automaton that it can reach, and runs through its texts with that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import lower_ascii, split_words

#: Texts are put into blocks of about so many words.
WORDS_PER_BLOCK = 2_000_000
#: Weight of a word's share in the corpus against what was seen behind the word before it (a Dirichlet prior).
PRIOR_WORDS = 1000.0
#: Stands for the end of a text, and so for what is before the first word of the next.
_END = np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(text: Column) -> Column:
    return F.transform(split_words(lower_ascii(text)), lambda word: F.xxhash64(word))


class _Stream:
    """The words of many texts one behind the other, each text with its end, and the distinct grams among them."""

    def __init__(self, table: pa.Table):
        lists = table["words"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        offsets = lists.offsets.to_numpy().astype(np.int64)
        self.lengths = np.diff(offsets) + 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        words = np.insert(lists.flatten().to_numpy().view(np.uint64), offsets[1:] - offsets[0], _END)
        pairs = np.roll(words, 1) * _MIX + words  # each word with the one before it
        self.grams, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        self.word, self.pair = places[:len(words)], places[len(words):]


def _ask(shards: int):
    """What one block has to know: its grams, cut into ranges, with how often its texts to learn from hold them."""

    def ask(table: pa.Table) -> pa.Table:
        stream = _Stream(table)
        learned = np.repeat(table["learned"].to_numpy(), stream.lengths)
        counts = sum(np.bincount(places[learned], minlength=len(stream.grams)) for places in (stream.word, stream.pair))
        shard = (stream.grams >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(shard, prepend=shard[0] + np.uint64(1)))
        ends = [*cuts[1:], len(shard)]
        smallest = [np.min_scalar_type(counts[a:b].max()) for a, b in zip(cuts, ends)]
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(cuts), pa.int64()),
            "shard": pa.array(shard[cuts].astype(np.int64)),
            "grams": pa.array([stream.grams[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "counts": pa.array([counts[a:b].astype(t).tobytes() for a, b, t in zip(cuts, ends, smallest)], pa.binary())})

    return ask


def _unpack(counts: bytes, number: int) -> np.ndarray:
    return np.frombuffer(counts, f"u{len(counts) // number}").astype(np.int64)


def _answer(table: pa.Table) -> pa.Table:
    """Adds up the counts of all blocks for one range of grams and gives each block those of its own grams."""
    asked = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
    counts = np.concatenate([_unpack(c, len(g)) for c, g in zip(table["counts"].to_pylist(), asked)])
    distinct, places = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(places, counts, len(distinct)).astype(np.int64)
    replies = np.split(total[places], np.cumsum([len(g) for g in asked])[:-1])
    return pa.table({"block": table["block"], "shard": table["shard"],
                     "counts": pa.array([r.astype(np.min_scalar_type(r.max())).tobytes() for r in replies], pa.binary()),
                     "number": pa.array([len(r) for r in replies], pa.int64())})


class BackoffAutomaton:
    """States, arcs and failure arcs for the grams of one block, as arrays over these grams."""

    def __init__(self, counts: np.ndarray, tokens: int, distinct: int):
        self.counts = counts
        self.root_arcs = np.log10((counts + 1) / (tokens + distinct + 1))
        self.failure_arcs = np.log10(PRIOR_WORDS / (counts + PRIOR_WORDS))

    def weigh(self, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The weight of each step of one pass over the words, from left to right.

        After a word the automaton is in that word's state, so the states of the pass are the words
        before each word. A pair that the corpus holds is an arc; otherwise the failure arc and an arc
        of the root are taken.
        """
        state = np.roll(word, 1)
        failed = self.failure_arcs[state] + self.root_arcs[word]
        seen = self.counts[pair]
        arc = np.log10(seen / (self.counts[state] + PRIOR_WORDS) + 10 ** failed)
        return np.where(seen > 0, arc, failed)


def _run(tokens: int, distinct: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        stream = _Stream(texts)
        replies = answers.sort_by("shard").select(["counts", "number"]).to_pylist()
        counts = np.concatenate([_unpack(r["counts"], r["number"]) for r in replies])
        automaton = BackoffAutomaton(counts, tokens, distinct)
        add = lambda values: np.add.reduceat(values, stream.starts)
        return pa.table({
            "doc_id": texts["doc_id"], "learned": texts["learned"], "n_tokens": pa.array(stream.lengths),
            "n_known": pa.array(add((counts[stream.word] > 0).astype(np.int64))),
            "base_score": pa.array(add(automaton.root_arcs[stream.word])),
            "score": pa.array(add(automaton.weigh(stream.word, stream.pair)))})

    return run


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """The log10 probability of each text of ``docs`` (doc_id, text) under a model of the ``learned`` ones.

    Returns one row for each row: doc_id, ``learned``, n_tokens (words and one end), n_known (those
    that the learned texts hold), train_tokens (all that these hold), base_score (by the shares of
    single words, with one added to every count) and ``score`` (with the word before taken into account).
    Words are split at white space, with A to Z lower-cased.

    A null text counts as empty; a null in ``learned`` as false. Rows without an id and rows that repeat
    one are scored, and learned from, like others. Other columns are ignored. Without learned texts every
    word is unknown; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    counted = texts.select("learned", F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("learned").alias("n_learned")).agg(
        F.sum("n"), F.sum("n_learned"), F.count_if(F.col("n_learned") > 0)).first()
    n_texts, n_learned_texts = texts.agg(F.count(F.lit(1)), F.count_if("learned")).first()
    all_words, words, distinct = (n or 0 for n in counted)
    tokens, distinct = words + n_learned_texts, distinct + (n_learned_texts > 0)
    blocks = (all_words + n_texts) // WORDS_PER_BLOCK + 1

    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    dealt = texts.select("*", block).repartition("block").select("block", "doc_id", "learned", _words(F.col("text")).alias("words"))
    asked = dealt.groupBy("block").applyInArrow(_ask(blocks), "block long, shard long, grams binary, counts binary")
    answers = asked.groupBy("shard").applyInArrow(_answer, "block long, shard long, counts binary, number long")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _run(tokens, distinct),
        f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
