"""The trie of conversation prefixes against one that plain Python builds; all turns are made up."""

import collections
import hashlib
import random

import pytest

from clinlake.llm import conversation_trie
from clinlake.llm.conversation_trie import build_prefix_trie, digest_ends

SCHEMA = "conv_id long, turn long, role string, text string, depth string"  # ``depth`` clashes with a result's name


def made_up_turns():
    draw = random.Random(3)
    turns = []
    for conv_id in range(0, 1400, 7):
        for turn in range(draw.choice([1, 2, 3, 9])):
            turns.append((conv_id, turn, draw.choice(["user", None]), draw.choice(["hello", "héllo", "", None]), "x"))
    turns += [(5000 + i, t, "user", "always the same", None) for i in range(300) for t in range(3)]
    turns += [(9001, None, "user", "first"), (9001, 1, "user", "b"), (9001, 1, "user", "a"), (9001, 1, "user", "a"), (None, 1, "user", "a")]
    turns += [(9002, t, "user", f"long {t % 5}") for t in range(600)]
    return [(*t, None)[:5] for t in turns]


def expected(turns, others=()):
    ordered = collections.defaultdict(list, {c: [] for c in others})
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            ordered[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id in sorted(ordered):
        whole = tuple(t[2:] for t in sorted(ordered[conv_id]))
        ends[whole].append(str(conv_id))
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv_id)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    return {(convs[0], len(p), members[p[:-1]][0] if p else None, len(convs), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(ends[p]).encode()).hexdigest() if p in ends else None) for p, convs in members.items()}


def found(trie):
    rows = trie.nodes.join(digest_ends(trie.ends), ["depth", "prefix"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@pytest.mark.parametrize("most_cells", [conversation_trie.MOST_CELLS, 64])
def test_equals_a_trie_in_plain_python(spark, monkeypatch, most_cells):
    """With a sketch that is far too small, prefixes are grouped exactly instead."""
    monkeypatch.setattr(conversation_trie, "MOST_CELLS", most_cells)
    monkeypatch.setattr(conversation_trie, "IDS_TOGETHER", 100)
    turns = made_up_turns()
    assert found(build_prefix_trie(spark.createDataFrame(turns, SCHEMA))) == expected(turns)


def test_conversations_without_turns_belong_to_the_root(spark):
    turns = [(4, 1, "user", "a", None), (5, 1, "user", "a", None)]
    others = spark.createDataFrame([(2,), (2,), (4,), (7,), (None,)], "conv_id long")
    for rows in (turns, []):
        assert found(build_prefix_trie(spark.createDataFrame(rows, SCHEMA), others)) == expected(rows, (2, 4, 7))


def test_no_conversations(spark):
    assert found(build_prefix_trie(spark.createDataFrame([], SCHEMA))) == set()
