"""Groups of near-duplicate documents, by an exact Jaccard join on word shingles.

Two documents link when the shingles they share are at least 80% of all shingles that either has. Put
the shingles of every document in one global order, whatever it is: then linked documents share a
shingle among the first 20% of each. This must hold under every order, so candidates are pairs that share
such a prefix shingle under one order, and are kept only if they do so under the other orders as well. Only
these are compared in full.

The orders put frequent shingles last, as told by counts in a table of fixed size, so passages that many
documents share hardly ever make candidates. Places in the first order also bound what two documents share: no
more than what follows their first shared shingle. So do bitmaps of a fixed size, in which each shingle flips one
bit: two sets differ in no fewer shingles than their bitmaps in bits. Long texts fill a small bitmap, so pairs that pass
it are compared by bitmaps that grow with the text as well. Groups of thousands of copies do not make all their pairs
either: documents with equal shingles are one node, and each shingle's documents are first compared with the
most typical of them. Only pairs that are still in different groups after that are compared one by one.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from math import ceil
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructType
from xxhash import xxh3_128_hexdigest

from wayfarer.functions.key_filter import key_filter, may_match
from wayfarer.llm.tables import SMALL_BATCHES, components, stored
from wayfarer.llm.words import read_corpus_table, shingles
from wayfarer.session import session_conf

#: Linked documents have at least so many shared shingles in a hundred.
PERCENT = 80
#: Counters for the frequency of shingles.
SLOTS = 1 << 18
#: Odd factors that give each further order its own hash of a shingle.
ORDERS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
#: Numbers of 64 bits in a set's small bitmap.
BITMAP = 8

_SHAPE = (
    StructType()
    .add("n_shingles", LongType())
    .add("same", StringType())
    .add("node", LongType())
    .add("bitmap", ArrayType(LongType()))
    .add("wide", BinaryType())
    .add("first", ArrayType(LongType()))
    .add("others", ArrayType(ArrayType(IntegerType())))
)


def _slots(sets: np.ndarray) -> np.ndarray:
    return (sets % np.uint64(SLOTS)).astype(np.int64)


def slot_counts(text: Column, docs: DataFrame) -> np.ndarray:
    """Documents per shingle, summed up in ``SLOTS`` counters by the shingle's hash."""

    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                np.add.at(total, _slots(shingles(value.as_py())), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    with session_conf(docs.sparkSession, SMALL_BATCHES):
        rows = docs.select(text.cast("binary")).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return counts


def prefixes(own: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The first shingles of a set under each order: as many as a linked document cannot all lack."""
    length = len(own) - ceil(len(own) * PERCENT / 100) + 1
    relative = counts[_slots(own)] / max(counts.mean(), 1)
    level = np.log2(np.maximum(relative, 1)).astype(np.uint64) << np.uint64(59)  # frequent ones come last
    ranks = [level | (own * np.uint64(factor)) >> np.uint64(5) for factor in (1, *ORDERS)]
    return [np.sort(np.partition(r, length - 1)[:length] if length < len(r) else r) for r in ranks]


def bitmap(own: np.ndarray, bits: int) -> np.ndarray:
    """Bytes whose ``bits`` bits tell for which remainders a set has an odd number of shingles."""
    odd = np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8))


def wide_bitmap(own: np.ndarray) -> bytes:
    """A bitmap with two to four bits for each shingle, their number being a power of two."""
    return bitmap(own, max(8, 1 << int(2 * len(own) - 1).bit_length())).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two wide bitmaps differ, after the longer one is folded to the size of the shorter."""
    short, long = sorted((a, b), key=len)
    folded = int.from_bytes(short)
    for i in range(0, len(long), len(short)):
        folded ^= int.from_bytes(long[i : i + len(short)])
    return folded.bit_count()


def _shape(counts: Broadcast):
    """What is known of a text's set of shingles: its size, a long and a short digest, its bitmap, and its
    prefixes, of which the further ones are cut to 32 bits."""

    @F.arrow_udf(_SHAPE)
    def shape(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            own = shingles(text.as_py())
            if len(own):
                first, *others = prefixes(own, counts.value)
                others = [(o & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32) for o in others]
                same = xxh3_128_hexdigest(own.tobytes())
                rows.append((len(own), same, int(same[:15], 16), bitmap(own, 64 * BITMAP).view(np.int64), wide_bitmap(own), first.view(np.int64), others))
            else:
                rows.append((0, None, None, None, None, [], []))
        sizes, same, node, bitmaps, wide, first, others = zip(*rows) if rows else ((),) * 7
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(same, pa.string()),
            pa.array(node, pa.int64()),
            pa.array(bitmaps, pa.list_(pa.int64())),
            pa.array(wide, pa.binary()),
            pa.array(first, pa.list_(pa.int64())),
            pa.array(others, pa.list_(pa.list_(pa.int32()))),
        ]
        return pa.StructArray.from_arrays(columns, _SHAPE.names)

    return shape


@F.arrow_udf(BooleanType())
def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    known = lru_cache(64)(shingles)  # one document is often compared with many in a row

    def linked(a: bytes, b: bytes) -> bool:
        x, y = known(a), known(b)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= PERCENT * (len(x) + len(y) - shared)

    return pa.array([linked(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.bool_())


@F.arrow_udf(LongType())
def _differing(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([differing_bits(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.int64())


def _enough(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Whether sets of these sizes link if they share so many shingles."""
    return 100 * shared >= PERCENT * (size_a + size_b - shared)


def _may_link(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Whether two sets may link if their first shared shingle has these places in them."""
    return _enough(F.least(size_a - place_a, size_b - place_b), size_a, size_b)


def _near(size_a: Column, bitmap_a: Column, size_b: Column, bitmap_b: Column) -> Column:
    """Whether two sets may link as far as their bitmaps tell."""
    differ = sum((F.bit_count(bitmap_a[i].bitwiseXOR(bitmap_b[i])) for i in range(BITMAP)), F.lit(0))
    return _enough((size_a + size_b - differ) / 2, size_a, size_b)


def _of_both(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Stored ``pairs`` (``a``, ``b``) with these columns of both. Of ``rows`` (``key``), only those in a pair are shuffled."""
    needed = may_match(rows, [F.col("key")], key_filter(pairs.select(F.explode(F.array("a", "b")))))
    for name in "ba":
        pairs = pairs.join(needed.select(F.col("key").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns]), name)
    return pairs


def _alike(pairs: DataFrame, shaped: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that also have near bitmaps and share a prefix shingle under every further order."""
    small = shaped.select("key", "n_shingles", "bitmap")
    for name in "ab":
        pairs = pairs.join(small.select(*[F.col(c).alias(name if c == "key" else f"{name}_{c}") for c in small.columns]), name)
    near = stored(pairs.where(_near(*map(F.col, ("a_n_shingles", "a_bitmap", "b_n_shingles", "b_bitmap")))).select("a", "b").distinct(), "pairs")
    wide = _of_both(near, shaped, "n_shingles", "wide").withColumn("differ", _differing("a_wide", "b_wide"))
    size_a, size_b = F.col("a_n_shingles"), F.col("b_n_shingles")
    near = stored(wide.where(_enough((size_a + size_b - F.col("differ")) / 2, size_a, size_b)).select("a", "b").distinct(), "pairs")
    found = _of_both(near, shaped, "others")
    for k in range(len(ORDERS)):
        found = found.where(F.arrays_overlap(F.col("a_others")[k], F.col("b_others")[k]))
    return found.select("a", "b").distinct()


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs, out of stored ones, whose texts link."""
    return _of_both(pairs, texts.withColumn("text", F.col("text").cast("binary")), "text").where(_linked("a_text", "b_text")).select("a", "b")


def _apart(entries: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Pairs of nodes in different groups that share a prefix shingle and may link by its places and their bitmaps.

    A pair is not made for a shingle if the two also share one of the two such shingles before it, which makes the
    pair already.
    """
    mixed = entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    in_order = Window.partitionBy("node").orderBy("place")  # no more rows than a text has shingles
    before = {f"before_{k}": F.lag("shingle", k).over(in_order) for k in (1, 2)}
    own = entries.join(mixed, "shingle", "left_semi").withColumns(before).join(bitmaps, "node")
    # Both sides of the join are the same rows under the same names, so that one shuffle serves both.
    pair = lambda *names: [F.col(f"{side}.{name}") for side in ("one", "other") for name in names]
    repeated = reduce(or_, [F.col(f"one.before_{i}") == F.col(f"other.before_{j}") for i in (1, 2) for j in (1, 2)])
    may_link = (
        (F.col("one.node") < F.col("other.node"))
        & (F.col("one.component") != F.col("other.component"))
        & _may_link(*pair("n_shingles", "place"))
        & ~F.coalesce(repeated, F.lit(False))
        & _near(*pair("n_shingles", "bitmap"))
    )
    pairs = own.alias("one").join(own.alias("other"), "shingle").where(may_link)
    return pairs.select("one.node", F.col("other.node").alias("other_node")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the smallest key it is linked with.

    Links are followed from document to document. A text that is null or has no words has no shingles and is
    linked with nothing. Rows that repeat a key are versions of one document, which has the links of all of them.
    A row without key is in no group: its ``component_id`` is null.
    """
    counts = docs.sparkSession.sparkContext.broadcast(slot_counts(F.col("text"), docs))  # SLOTS numbers
    shape = _shape(counts)(F.col("text").cast("binary"))
    shaped = stored(docs.select(F.col(key).alias("key"), shape.alias("shape")).select("key", "shape.*"), "shingles")
    texts = docs.select(F.col(key).alias("key"), "text")

    # Documents with equal shingles are one node, for which the smallest key stands.
    keyed = shaped.where("key IS NOT NULL AND same IS NOT NULL")
    firsts = keyed.groupBy("same", "node").agg(F.min("key").alias("key"))
    copies = keyed.join(firsts.select("same", F.col("key").alias("b")), "same").select(F.col("key").alias("a"), "b")
    first = lambda node, name: firsts.select(F.col("node").alias(node), F.col("key").alias(name))

    # Every shingle's documents are compared with the one of them that has most in common with others.
    entries = keyed.select("node", "n_shingles", F.posexplode("first").alias("place", "shingle")).repartition("shingle")
    whole_rows = F.expr("count(node, n_shingles, place)").alias("n")  # reads all columns, so one shuffle serves the join below twice
    common = entries.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"), whole_rows).where("low < high")
    shared = stored(entries.join(common.select("shingle", "n"), "shingle").distinct(), "entries")
    typical = shared.groupBy("node", "n_shingles").agg((F.sum("n") / F.col("n_shingles")).alias("typical")).drop("n_shingles")
    leader = F.max(F.struct("typical", "node", "n_shingles", "place")).alias("leader")
    near_leader = (
        shared.join(shared.join(typical, "node").groupBy("shingle").agg(leader), "shingle")
        .where(F.col("node") != F.col("leader.node"))
        .where(_may_link(*map(F.col, ("n_shingles", "place", "leader.n_shingles", "leader.place"))))
        .select("node", F.col("leader.node").alias("other_node"))
        .distinct()
    )
    compared = stored(_alike(_keys(near_leader, first), shaped), "pairs")
    links = stored(_links(compared, texts), "links")

    # What is still apart is compared pair by pair.
    grouped = firsts.join(components(links), firsts["key"] == F.col("member"), "left")
    grouped = grouped.select("node", F.coalesce("component", "key").alias("component"))
    rest = stored(_apart(shared.drop("n").join(grouped, "node"), keyed.select("node", "bitmap").distinct()), "apart")
    more = stored(_alike(_keys(rest, first).join(compared, ["a", "b"], "left_anti"), shaped), "pairs")
    final = components(links.union(_links(more, texts)).union(copies))
    return shaped.join(final, shaped["key"] == final["member"], "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id")
    )


def _keys(pairs: DataFrame, first) -> DataFrame:
    """The keys ``a`` < ``b`` that stand for pairs of nodes."""
    found = pairs.join(first("node", "x"), "node").join(first("other_node", "y"), "other_node")
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its number of shingles and the smallest id in its group of near duplicates."""
    return near_duplicates(read_corpus_table(spark, folder, "documents").select("doc_id", "text"))
