"""The prefix trie against a version that builds it in memory. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from streamfold.llm.digests import list_digests
from streamfold.llm.prefix_trie import SpillingQueue, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, range int"


def in_memory(rows: list[tuple], more: tuple = ()) -> tuple[set[tuple], dict[int, tuple]]:
    """Node rows without their names, and every conversation's whole path."""
    paths: dict[int, list] = defaultdict(list)
    for conv in more:
        paths[conv] = []
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            paths[conv].append((turn is not None, turn or 0, role or "", hashlib.md5((text or "").encode()).hexdigest(), text or ""))
    paths = {c: [(t[2], t[4]) for t in sorted(p)] for c, p in paths.items()}
    members: dict[tuple, list[int]] = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children: dict[tuple, list[tuple]] = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].encode().split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n])
            for n in members}, {c: tuple(p) for c, p in paths.items()}


def nodes_of(trie) -> list[tuple]:
    return [tuple(r)[1:] for r in trie.nodes.collect()]


@pytest.mark.parametrize("shard,ranges", [(1, 7), (3, 3), (1000, None)])
def test_trie_equals_the_one_built_in_memory(spark, shard, ranges):
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        opening = rng.randrange(4)
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            text = f"opening {opening} {turn}" if turn < 3 else f"{rng.randrange(3)} said  more\n"
            rows.append((conv, turn, "user", text, "x", 1))
    rows += [(100 + c, t, "user", "the same long talk", "x", 1) for c in range(2) for t in range(40)]
    rows += [(7, None, None, None, None, None), (7, None, "user", None, None, None), (7, 2, "user", "again", None, 1), (7, 2, "user", "again", None, 1),
             (None, 1, "user", "nobody's turn", None, None), (8, 1, "a", "", None, None)]
    rng.shuffle(rows)
    trie = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(500,), (None,), (7,)], "conv_id long"), shard, queue_size=5, ranges=ranges)
    want, paths = in_memory(rows, (500,))
    found = nodes_of(trie)
    assert len(found) == len(want) and set(found) == want
    ends = {r["conv_id"]: r["node"] for r in trie.ends.collect()}
    assert ends.keys() == paths.keys()
    assert all((ends[a] == ends[b]) == (paths[a] == paths[b]) for a in paths for b in paths)
    assert set(ends.values()) <= {r["node"] for r in trie.nodes.collect()}


def test_no_conversation_gives_no_node_and_ids_may_be_text(spark):
    empty = prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes_of(empty) == [] and empty.ends.count() == 0
    named = prefix_trie(spark.createDataFrame([("b", 1, "user", "hi there"), ("a", 1, "user", "hi there")], "conv_id string, turn int, role string, text string"))
    assert sorted(nodes_of(named)) == [("a", 0, None, 2, 1, 1, 2), ("a", 1, "a", 2, 0, 1, 2)]


def test_queue_returns_messages_by_priority_over_spilled_runs():
    rng, queue = random.Random(1), SpillingQueue(size=10)
    pushed = [(rng.randrange(30), n) for n in range(500)]
    for priority, n in pushed:
        queue.push((priority,), (n, None))
    for priority in range(30):
        assert sorted(m[0] for m in queue.pop((priority,))) == [n for p, n in pushed if p == priority]


def test_list_digests_join_ascending_values_over_pieces(spark, monkeypatch):
    monkeypatch.setattr("streamfold.llm.digests.PIECE_VALUES", 3)
    rows = [("a", n) for n in range(25)] + [("b", 100), ("b", 20), ("b", 20), (None, 1)]
    found = list_digests(spark.createDataFrame(rows, "g string, v long").repartition(4), "g", "v")
    want = {"a": ",".join(map(str, range(25))), "b": "20,20,100"}
    assert {r["g"]: r["sha256"] for r in found.collect()} == {g: hashlib.sha256(t.encode()).hexdigest() for g, t in want.items()}
