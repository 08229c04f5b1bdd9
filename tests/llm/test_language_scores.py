"""Scores of texts against a model counted in plain Python, on small made-up rows."""

import collections
import math
import re

import pytest
from pyspark.sql import functions as F

from clinlake.llm import language_scores
from clinlake.llm.language_scores import PRIOR_WORDS, score_texts

TEXTS = ["the cat sat on the mat", "The cat  sat\n on a chair", "", None, "a a a a", "unseen words only", "the cat sat on the mat",
         "one", " \t ", "the dog sat on the cat " * 200]
SCHEMA = "doc_id long, text string, learn boolean, score string"  # ``score`` clashes with a result's name


def expected(rows):
    words = [[*re.findall(r"[^ \t-\r]+", (text or "").lower()), None] for _, text, _, _ in rows]
    taught = [w for w, row in zip(words, rows) if row[2]]
    single = collections.Counter(w for ws in taught for w in ws)
    double = collections.Counter(p for ws in taught for p in zip([None, *ws], ws))
    tokens, distinct = sum(single.values()), len(single)
    share = lambda w: (single[w] + 1) / (tokens + distinct + 1)
    after = lambda g, w: (double[g, w] + PRIOR_WORDS * share(w)) / (single[g] + PRIOR_WORDS)
    return [(row[0], bool(row[2]), len(ws), sum(single[w] > 0 for w in ws), tokens, sum(math.log10(share(w)) for w in ws),
             sum(math.log10(after(g, w)) for g, w in zip([None, *ws], ws))) for row, ws in zip(rows, words)]


def in_order(rows):
    return sorted((tuple(-1 if x is None else x for x in row) for row in rows), key=lambda r: [round(x, 6) for x in r])


@pytest.mark.parametrize("words_per_block", [language_scores.WORDS_PER_BLOCK, 300])
@pytest.mark.parametrize("learned", ["some", "none"])
def test_scores_equal_counts_in_plain_python(spark, monkeypatch, words_per_block, learned):
    monkeypatch.setattr(language_scores, "WORDS_PER_BLOCK", words_per_block)
    rows = [(k, text, None if k == 5 else learned == "some" and k % 4 > 0, "x") for k, text in enumerate(TEXTS)]
    rows += [rows[1], (None, "the cat", learned == "some", None)]
    found = in_order(score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learn")).collect())
    for got, want in zip(found, in_order(expected(rows)), strict=True):
        assert got == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_no_rows(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.col("learn")).collect() == []


def test_probabilities_of_the_next_word_add_up_to_one(spark):
    known = "a b c b a b".split()
    rows = [(0, " ".join(known), True, None)] + [(k, f"a {w}", False, None) for k, w in enumerate(["a", "b", "c", "new"], 1)]
    rows += [(5, "a", False, None), (6, "", False, None)]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learn")).collect()}
    end_after = lambda w, count: math.log10((count + PRIOR_WORDS * 2 / 12) / (known.count(w) + PRIOR_WORDS))
    first = score[5] - end_after("a", 0)  # the probability of "a" as the first word
    ends = [end_after("a", 0), end_after("b", 1), end_after("c", 0), math.log10(2 / 12)]
    following = sum(10 ** (score[k] - end - first) for k, end in enumerate(ends, 1))
    assert following + 10 ** end_after("a", 0) == pytest.approx(1)
