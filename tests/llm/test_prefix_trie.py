"""The trie of conversations, against counts over all beginnings of small made-up conversations."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from wayfarer.llm.prefix_trie import SlotTable, gather_turns, prefix_trie

CONVERSATIONS = "conv_id long, turns array<struct<role string, text string>>, depth int"


def brute_force(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    members = defaultdict(list)
    for key, turns in conversations:
        for n in range(len(turns) + 1):
            members[tuple(turns[:n])].append((key, len(turns) == n))
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for n in range(len(path) + 1):
            leaves[path[:n]] += children[path] == 0
            saved[path[:n]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    first = lambda path: min(key for key, _ in members[path])
    ends = lambda own: sha256(",".join(str(key) for key, last in sorted(own) if last).encode()).hexdigest()
    return sorted(
        (first(p), len(p), first(p[:-1]) if p else -1, len(own), children[p], leaves[p], saved[p], ends(own)) for p, own in members.items()
    )


def found(nodes) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in nodes.collect())


@pytest.mark.parametrize("block_nodes", [1, 7, 1000])
def test_counts_of_all_beginnings(spark, block_nodes):
    """A third of the conversations are alike, so their path spans many small blocks."""
    random = np.random.default_rng(block_nodes)
    rows = [(k, [("user", f"turn {t} " * t) for t in random.integers(0, 3, random.integers(0, 6)).tolist()]) for k in range(80)]
    rows += [(100 + k, [("user", "the same"), ("assistant", "answer")]) for k in range(40)]
    table = spark.createDataFrame([(k, t, 7) for k, t in rows], CONVERSATIONS).repartition(5)
    assert found(prefix_trie(table, block_nodes=block_nodes)) == brute_force(rows)


def test_odd_conversations(spark):
    """No turns, null turns, null role and text, a repeated id, no id; role and text do not run into each other."""
    rows = [(1, []), (2, None), (3, [(None, None)]), (3, [("", "")]), (4, [("a", "b c")]), (5, [("ab", " c")]), (None, [("a", "lost")])]
    plain = [(1, []), (2, []), (3, [("", "")]), (3, [("", "")]), (4, [("a", "b c")]), (5, [("ab", " c")])]
    assert found(prefix_trie(spark.createDataFrame([(*r, 0) for r in rows], CONVERSATIONS))) == brute_force(plain)
    assert found(prefix_trie(spark.createDataFrame([], CONVERSATIONS))) == []


def test_a_very_long_conversation(spark):
    rows = [(1, [("user", "again")] * 3000), (2, [("user", "again")] * 2999)]
    nodes = {row["depth"]: row for row in prefix_trie(spark.createDataFrame([(*r, 0) for r in rows], CONVERSATIONS), block_nodes=500).collect()}
    assert len(nodes) == 3001
    assert (nodes[0].saved_tokens, nodes[2999].n_convs, nodes[3000].n_convs, nodes[0].n_leaves) == (2999, 2, 1, 1)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "last"), (1, None, None, "first"), (1, 1, "b", None), (1, 1, "a", "x"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert [tuple(t) for t in gather_turns(table).first().turns] == [("", "first"), ("a", "x"), ("b", ""), ("user", "last")]


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), np.uint64)
    table = SlotTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert set(table.slots(digests[4000:])) == {-1}
