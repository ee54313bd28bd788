"""The prefix tree against a direct count of all beginnings. All turns are made up."""

import hashlib
import random

import pytest

from orderlake.llm import prefix_tree
from orderlake.llm.prefix_tree import ZFastTrie, conversation_tree, fattest

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """Rows of the tree of {id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows = set()
    for node, inside in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        childless = [n for n in subtree if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        children = sum(m[:-1] == node for m in members if m)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(inside), len(node), parent, len(inside), children, len(childless), saved, digest))
    return rows


def made_up_conversations(number):
    draw = random.Random(3)
    found = {c: [(draw.choice("ua"), draw.choice(["", "é", "no", "yes"])) for _ in range(draw.randint(0, 9))] for c in range(number)}
    return found | {number + i: [("u", "hello")] * 30 for i in range(3)} | {number + 9: [("u", "hello")] * 25 + [("a", "bye")]}


@pytest.mark.parametrize(("stretch", "trie_turns"), [(1024, 200_000), (4, 200_000), (3, 20)])
def test_tree_equals_plain_count(spark, monkeypatch, stretch, trie_turns):
    """Long conversations cut into stretches and tries begun anew give the same tree."""
    monkeypatch.setattr(prefix_tree, "STRETCH", stretch)
    monkeypatch.setattr(prefix_tree, "TRIE_TURNS", trie_turns)
    conversations = made_up_conversations(60)
    rows = [(c, i, role, text, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_tree(turns, ids)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_tree(conversations), key=str)


def test_nulls_repeated_rows_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 2, "a", "x"), (1, None, None, "x"), (1, 2, "a", "x"), (2, 1, "", None), (None, 1, "u", "left out"), (3, 0, None, "")]
    expected = plain_tree({1: [("", "x"), ("a", "x"), ("a", "x")], 2: [("", "")], 3: [("", "")]})
    found = conversation_tree(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert conversation_tree(spark.createDataFrame([], schema)).collect() == []


def test_exit_edge_takes_few_look_ups():
    """A conversation of a million turns leaves the trie after about 20 look-ups."""
    trie, keys = ZFastTrie(), [i.to_bytes(4) for i in range(1_000_000)]
    trie.insert(1, keys, {})
    asked = []

    class Counting(dict):
        def get(self, key, default=None):
            asked.append(key)
            return super().get(key, default)

    trie.handles = Counting(trie.handles)
    assert trie.exit_edge(keys[:700_000] + [b"other"]) in (trie.root, trie.root.children[keys[0]])
    assert 0 < len(asked) <= 21


def test_fattest_number():
    for low in range(70):
        for high in range(low + 1, 71):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
