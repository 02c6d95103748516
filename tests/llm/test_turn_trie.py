"""The conversation trie against a plain dictionary of prefixes. All turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

pytest.importorskip("tidepool.llm")

from tidepool.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string, keys string, first int"
PATHS = "conv_id long, path array<struct<id:binary,size:long>>"


def plainly(paths):
    """Every prefix in one dictionary. ``paths`` are pairs of an id and its list of (role, text)."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, path in paths:
        ends[tuple(path)].append(conv_id)
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv_id)
    leaves, saved, children = collections.Counter(), collections.Counter(), collections.Counter()
    for node in members:
        children[node[:-1]] += len(node) > 0
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    for node, own in members.items():
        yield (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
               hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())


def some_conversations():
    rng = random.Random(11)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "é🙂", "one more"]))
    deep = [("user", f"question {i}") for i in range(30)]
    found = {i: [turn() for _ in range(rng.randint(1, 5))] for i in range(120)}
    found |= {i: deep[:rng.randint(20, 30)] + [turn()] for i in range(200, 240)}
    return found | {i: deep[:7] for i in range(300, 360)}


@pytest.mark.parametrize("container_turns", [1 << 17, 25, 1])
def test_nodes_equal_a_plain_dictionary(spark, monkeypatch, container_turns):
    monkeypatch.setattr(turn_trie, "IDS_PER_PIECE", 7)
    found = some_conversations()
    rows = [(i, k if k else None, role or None, text or None, "clash", 3) for i, path in found.items() for k, (role, text) in enumerate(path)]
    random.Random(2).shuffle(rows)
    paths = turn_trie.conversation_paths(spark.createDataFrame(rows + [(None, 1, "user", "lost", "", 0)], SCHEMA))
    # Two conversations without turns, and one id that stands in the table twice.
    empty = spark.createDataFrame([(5000, []), (-3, None), (300, [])], PATHS)
    nodes = [tuple(row) for row in turn_trie.conversation_trie(paths.unionAll(empty), container_turns).collect()]
    key = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted(nodes, key=key) == sorted(plainly([*found.items(), (5000, []), (-3, []), (300, [])]), key=key)


def test_tables_without_turns(spark):
    none = turn_trie.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert turn_trie.conversation_trie(none).count() == 0
    one = turn_trie.conversation_trie(spark.createDataFrame([(4, [])], PATHS)).collect()
    assert [tuple(row)[:-1] for row in one] == [(4, 0, None, 1, 0, 1, 0)]
