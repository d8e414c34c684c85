"""The trie of all beginnings of conversations, and what sharing them saves.

Conversations that begin with the same turns share these turns' nodes. They are sorted by their turns and cut
into blocks of a bounded number of nodes. A block enumerates its distinct prefixes by digest, gives each a slot of
a minimal perfect hash table, scatters counts into one flat array for each figure, and adds them up through the
array of parents' slots, deepest nodes first.

In this order all conversations below a node are neighbours, so only nodes on a block's first and last
path can go on in other blocks. These few are added up once more in a table of their own. No prefix is too common
for that: a beginning that a third of all conversations share spans many blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored
from wayfarer.llm.words import word_count

#: Nodes of a block at most, but for what its last conversation adds.
BLOCK_NODES = 500_000
#: Digest of the empty beginning.
ROOT = bytes(16)
#: Digest of no members at all.
NO_MEMBERS = sha256().hexdigest()

_NODE = (
    "node binary, parent binary, depth long, words long, n_convs long, first long, n_children long, n_leaves long, "
    "saved_tokens long, open boolean, parent_first long"
)
_NAMES = [column.split()[0] for column in _NODE.split(", ")]
_TYPES = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
_KINDS = [_TYPES[column.split()[1]] for column in _NODE.split(", ")]
_NONE = np.iinfo(np.int64).max


def gather_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation, ``key`` and ``turns``, from one row for each turn (``key``, ``turn``, ``role``, ``text``).

    A null turn number comes first, equal ones are ordered by role and text. A null role or text is empty. Rows without key are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


class SlotTable:
    """A minimal perfect hash table: each of n distinct digests has its own slot below n, where it is stored for verification.

    Digests that are alone at their place of the first level stay there; the others try again at the next, smaller one.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        self.digests = np.empty_like(digests)
        start, left = 0, digests
        while len(left):
            size = 2 * len(left) + 1
            places = self._places(left, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            slots = np.where(alone, start + np.cumsum(alone) - 1, -1)
            stays = alone[places]
            self.digests[slots[places[stays]]] = left[stays]
            self.levels.append((size, slots))
            start, left = start + int(alone.sum()), left[~stays]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ (digests[:, 1] * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(11)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for those that are not in the table."""
        found = np.full(len(digests), -1)
        for level, (size, slots) in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = slots[self._places(digests[open_], level, size)]
        known = found >= 0
        known[known] = (self.digests[found[known]] == digests[known]).all(axis=1)
        return np.where(known, found, -1)


def _numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def add_up(nodes: dict[str, list], held: set[bytes]) -> pa.RecordBatch:
    """Figures of a table of nodes with what is known of them so far, one entry of each list for each distinct node.

    The nodes ``held``, which are open, and with each node its ancestors, pass nothing to their parents yet.
    """
    table = SlotTable(_numbers(nodes["node"]))
    slot = table.slots(_numbers(nodes["node"]))
    scatter = lambda values, kind=np.int64: _scattered(np.asarray(values, kind), slot)
    depth, words, n_convs, first, n_children, n_leaves, saved = (scatter(nodes[c]) for c in ("depth", "words", "n_convs", "first", "n_children", "n_leaves", "saved_tokens"))
    parent = scatter(table.slots(_numbers([p or ROOT for p in nodes["parent"]])))
    is_open = scatter([n in held for n in nodes["node"]], bool)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        done = level[~is_open[level]]
        n_leaves[done] += n_children[done] == 0
        saved[done] += (n_convs[done] - 1) * words[done]
        passed = done[depth[done] > 0]
        above = parent[passed]
        np.minimum.at(first, above, first[passed])
        for total, values in ((n_convs, n_convs[passed]), (n_leaves, n_leaves[passed]), (saved, saved[passed]), (n_children, 1)):
            np.add.at(total, above, values)
    parent_known = (depth > 0) & ~is_open[parent]
    columns = [nodes["node"], nodes["parent"], *(c[slot] for c in (depth, words, n_convs, first, n_children, n_leaves, saved, is_open))]
    columns.append(pa.array(first[parent][slot], mask=~parent_known[slot]))
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _KINDS)], _NAMES)


def _scattered(values: np.ndarray, slot: np.ndarray) -> np.ndarray:
    out = np.empty_like(values)
    out[slot] = values
    return out


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Nodes of conversations (``key``, ``digests``, ``words``) that come sorted by their turns, in blocks of about ``size`` nodes."""
    nodes, path, turns, opening = _new_block(), [ROOT], [], None
    for batch in batches:
        for key, digests, words in zip(*(batch.column(i) for i in range(3))):
            digests = digests.as_py()
            shared = next((i for i, (a, b) in enumerate(zip(digests, turns)) if a != b), min(len(digests), len(turns)))
            if len(nodes["node"]) >= size:
                yield add_up(nodes, {*opening, *path})
                nodes, shared, opening = _new_block(), 0, None
            path, turns = path[: shared + 1], digests
            if opening is None:
                _add_node(nodes, ROOT, None, 0, 0)
            for depth, (digest, n) in enumerate(zip(digests[shared:], words.as_py()[shared:]), shared + 1):
                path.append(md5(path[-1] + digest).digest())
                _add_node(nodes, path[-1], path[-2], depth, n)
            opening = opening or list(path)
            end = nodes["place"][path[-1]]
            nodes["n_convs"][end] += 1
            nodes["first"][end] = min(nodes["first"][end], key.as_py())
    if opening is not None:
        yield add_up(nodes, {*opening, *path})


def _new_block() -> dict:
    return {name: [] for name in _NAMES} | {"place": {}}


def _add_node(nodes: dict, node: bytes, parent: bytes | None, depth: int, words: int) -> None:
    nodes["place"][node] = len(nodes["node"])
    for name, value in (("node", node), ("parent", parent), ("depth", depth), ("words", words), ("n_convs", 0), ("first", _NONE), ("n_children", 0), ("n_leaves", 0), ("saved_tokens", 0)):
        nodes[name].append(value)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [batch for batch in batches if len(batch)]
    if rows:
        yield add_up(pa.Table.from_batches(rows).to_pydict(), set())


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined keys of each node, from rows (``node``, ``key``) in that order. Keeps no keys in memory."""
    now, state = None, None
    for batch in batches:
        done = []
        for node, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != now:
                done += [(now, state.hexdigest())] if state else []
                now, state = node, sha256(b"%d" % key)
            else:
                state.update(b",%d" % key)
        yield _digest_rows(done)
    yield _digest_rows([(now, state.hexdigest())] if state else [])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["end", "ends_sha256"])


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def prefix_trie(conversations: DataFrame, key: str = "conv_id", block_nodes: int = BLOCK_NODES) -> DataFrame:
    """One row for each distinct beginning of ``conversations`` (``key``: an integer, ``turns``: an array of role and text).

    A node is named by its smallest member, ``key``, and its ``depth``, the number of its turns; the root has none.
    ``parent_<key>`` names its parent (null for the root); ``n_convs`` counts the conversations that begin with it,
    ``n_children`` its children, ``n_leaves`` the nodes without children below it or itself. ``saved_tokens`` are the words of
    its last turn and of those below it that need not be processed again for the second and all further members.
    ``ends_sha256`` is the SHA-256 of the keys of the members that end here, in numeric order and joined by commas.

    Conversations without turns, or with null turns, are members of the root; a null role or text is empty. Those without
    key are left out. Rows that repeat a key count each. Without conversations there are no nodes.
    """
    text = lambda value: F.coalesce(value, F.lit(""))
    own = lambda t: _digest(F.octet_length(text(t["role"])).cast("string"), F.lit(":"), text(t["role"]), text(t["text"]))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.transform(turns, own).alias("digests"), F.transform(turns, lambda t: word_count(t["text"])).alias("words")
    )
    paths = stored(paths, "paths")
    blocks = stored(paths.repartitionByRange("digests", "key").sortWithinPartitions("digests", "key").mapInArrow(partial(_blocks, size=block_nodes), _NODE), "blocks")

    # At most the two outer paths of each block are open.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    halves = blocks.where("open").groupBy("node", "parent", "depth", "words").agg(*sums, F.min("first").alias("first"))
    top = stored(halves.repartition(1).mapInArrow(_merge, _NODE), "top")

    chain = F.aggregate("digests", F.lit(ROOT), lambda before, digest: _digest(before, digest))
    ends = paths.select(chain.alias("end"), "key").repartition("end").sortWithinPartitions("end", "key").mapInArrow(_member_digests, "end binary, ends_sha256 string")
    parents = top.select(F.col("node").alias("parent"), F.col("first").alias("top_first"))
    return (
        blocks.where("NOT open").union(top).join(parents, "parent", "left").join(ends, F.col("node") == F.col("end"), "left").select(
            F.col("first").alias(key), "depth", F.coalesce("parent_first", "top_first").alias(f"parent_{key}"),
            "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
        )
    )
