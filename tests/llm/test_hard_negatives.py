"""Hard negatives against a search through all pairs, and the bounds that spare most of them."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinlake.llm import hard_negatives
from clinlake.llm.hard_negatives import mine_hard_negatives, score_bounds, summarize

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"  # ``rank`` clashes with a result's name


def made_up_vectors(count, size):
    draw = random.Random(count)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(3)]
    return [(i, [float(np.float32(c + draw.gauss(0, 0.6))) for c in centres[i % 3]], draw.choice([i % 3, i % 3, 7]), None)
            for i in range(count)]


def expected(rows, is_anchor, positives=5, negatives=3):
    usable = {(i, tuple(v), label) for i, v, label, _ in rows if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)}
    whole = {row: [math.floor(256 * x) for x in row[1]] for row in usable}
    found = set()
    for anchor in filter(lambda row: is_anchor(row[0]), usable):
        score = lambda row: sum(a * b for a, b in zip(whole[anchor], whole[row]))
        ranked = sorted(((-score(row), row[0], row[2]) for row in usable if row[0] != anchor[0]))
        for best, positive, _ in [r for r in ranked if r[2] == anchor[2]][:positives]:
            near = [r for r in ranked if r[2] != anchor[2] and 50 * -best <= 100 * -r[0] <= 95 * -best][:negatives]
            found |= {(anchor[0], positive, rank, i, -best, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("size", [5, 40])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROWS_TOGETHER", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS_TOGETHER", 8)
    rows = made_up_vectors(230, size)
    same = rows[12][1]
    rows += [(300 + i, same, i % 3, None) for i in range(12)]  # ties
    rows += [rows[20], (None, same, 1, None), (401, None, 1, None), (402, same, None, None), (403, [], 1, None),
             (404, [float("nan")] * size, 1, None), (405, [None] * size, 1, None), (406, [float("inf")] * size, 1, None),
             (410, same[:3], 0, None), (420, [0.0] * size, 1, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows, lambda i: i % 10 == 0)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1, None)], [(10, [1.0], 1, None), (11, None, None, None)]])
def test_nothing_to_find(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_bounds_hold_and_finer_segments_are_closer():
    vectors = np.random.default_rng(1).normal(0, 100, (60, 64)).round()
    exact, summaries = vectors @ vectors.T, summarize(vectors)
    width = []
    for level in range(2):
        low, high = score_bounds(summaries, summaries, level)
        assert (low <= exact + 1).all() and (exact <= high + 1).all()
        width.append((high - low).mean())
    assert width[1] < width[0]
