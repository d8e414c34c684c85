"""Benchmark items inside training documents, by MinHash containment search.

An item is short and a document may be long, so the two are never compared as wholes. Items are
partitioned by size. For each size class a document is cut into windows of twice the class's largest
item, at steps of that size, so that any passage as long as an item lies inside one window. An item
whose MinHash meets that of a window in at least one place is a candidate, and the share of the item's
word shingles that the document has then decides exactly. Documents that have fewer shingles of all items together than the
smallest one needs are passed over first. Items shorter than a shingle are looked up as they are, as runs of words.

The items' hashes go to all tasks in blocks of a fixed number of items, so a larger benchmark means
more blocks, not a larger broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from wayfarer.llm.words import SHINGLE_WORDS, read_corpus_table, shingles, window_hashes, word_hashes

#: Share of an item's shingles that a document must have.
CONTAINMENT = 0.8
#: Hash functions of a MinHash.
HASHES = 64
#: Items that are searched for together.
BLOCK_ITEMS = 10_000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64)


@dataclass(frozen=True)
class ItemIndex:
    """Items by number, with their shingles; for each size class and hash function, minima and their items.

    ``known``: all shingles of these items in ascending order; ``least``: those of the smallest item. ``short``: hashes and items by number of words.
    """

    ids: list
    sets: list[np.ndarray]
    classes: dict[int, list[tuple[np.ndarray, np.ndarray]]]
    known: np.ndarray
    least: int
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(items: list[tuple[object, str | None]]) -> ItemIndex:
    """Index (id, text) pairs. Items without words are left out."""
    kept = [(i, shingles(t.encode()), len(t.encode().split())) for i, t in items if t and t.encode().split()]
    members, short = defaultdict(list), defaultdict(list)
    for number, (_, own, n_words) in enumerate(kept):
        if n_words < SHINGLE_WORDS:
            short[n_words].append(number)
        else:
            members[1 << int(len(own) - 1).bit_length()].append(number)
    classes = {}
    for size, numbers in sorted(members.items()):
        minima = np.array([[(kept[n][1] * a + b).min() for n in numbers] for a, b in zip(_FACTORS, _SHIFTS)])
        order = np.argsort(minima, axis=1, kind="stable")
        classes[size] = [(row[o], np.array(numbers)[o]) for row, o in zip(minima, order)]
    known = [kept[n][1] for numbers in members.values() for n in numbers]
    return ItemIndex(
        [i for i, _, _ in kept], [s for _, s, _ in kept], classes, np.unique(np.concatenate([np.empty(0, np.uint64), *known])),
        min(map(len, known), default=0),
        {n: (np.array([kept[i][1][0] for i in numbers]), np.array(numbers)) for n, numbers in short.items()},
    )


def contained_items(text: bytes | None, index: ItemIndex, containment: float = CONTAINMENT) -> list:
    """Ids of the items of which the text has at least this share of shingles, or which it has as a whole, in the index's order."""
    words = word_hashes(text.lower() if text else None)
    found: set[int] = set()
    for size, (hashes, numbers) in index.short.items():
        found.update(numbers[np.isin(hashes, window_hashes(words, size))].tolist())
    own = window_hashes(words, SHINGLE_WORDS)
    places = np.searchsorted(index.known[:-1], own)
    if len(index.known) and (index.known[places] == own).sum() >= containment * index.least:
        distinct = np.unique(own)
        shared = lambda n: np.isin(index.sets[n], distinct, assume_unique=True).sum()
        found.update(n for n in _candidates(own, index) if shared(n) >= containment * len(index.sets[n]))
    return [index.ids[n] for n in sorted(found)]


def _candidates(own: np.ndarray, index: ItemIndex) -> set[int]:
    """Items whose MinHash meets that of a window of these shingles, which are in text order, in at least one place."""
    candidates: set[int] = set()
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        hashes = own * factor + shift
        for size, tables in index.classes.items():
            least = np.minimum.reduceat(hashes, np.arange(0, len(hashes), size))
            windows = np.minimum(least[:-1], least[1:]) if len(least) > 1 else least
            minima, numbers = tables[k]
            low, high = np.searchsorted(minima, windows, "left"), np.searchsorted(minima, windows, "right")
            for a, b in zip(low[high > low], high[high > low]):
                candidates.update(numbers[a:b].tolist())
    return candidates


def _search(index: Broadcast, id_type: DataType, containment: float):
    @F.arrow_udf(ArrayType(id_type))
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([contained_items(t.as_py(), index.value, containment) for t in texts], pa.list_(to_arrow_type(id_type)))

    return search


def benchmark_items(spark: SparkSession, text: Column, benchmark: DataFrame, containment: float = CONTAINMENT) -> Column:
    """An array with the ids of all ``benchmark`` items (``item_id``, ``text``) that a text contains.

    A null text contains none. Items without id or words are not searched for; an item whose text is repeated
    under several ids is found under each of them.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    id_type = items.schema["item_id"].dataType
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = F.array().cast(ArrayType(id_type))
    for block in range(blocks):
        # About BLOCK_ITEMS items, whatever the size of the benchmark.
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(index_items(sorted(map(tuple, own))))
        found = F.concat(found, _search(index, id_type, containment)(text.cast("binary")))
    return F.array_sort(F.array_distinct(found))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items' ids."""
    docs = read_corpus_table(spark, folder, "documents")
    items = benchmark_items(spark, F.col("text"), read_corpus_table(spark, folder, "benchmark"))
    return docs.select("doc_id", items.alias("item_ids")).where(F.size("item_ids") > 0)
