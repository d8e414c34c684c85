"""Operators that compare documents with each other, against brute force on small made-up corpora."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wayfarer.llm import class_model, near_duplicates, repeats
from wayfarer.llm.tables import stored
from wayfarer.session import session_conf

DOCS = "doc_id long, text string"


def corpus() -> list[tuple[int | None, str | None]]:
    """Random texts, copies with a few words changed, a shared passage, and odd rows."""
    random = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [list(random.choice(vocabulary, 90)) for _ in range(12)]
    for source in (0, 0, 0, 1, 2):
        copy = list(texts[source])
        for place in random.integers(0, 90, random.integers(0, 4)):
            copy[place] = "changed"
        texts.append(copy)
    passage = list(random.choice(vocabulary, 20))
    texts += [texts[5][:30] + passage + texts[6][:30], passage + texts[7][:9], ["Three", "short", "words"], ["three", "SHORT", "words"], ["again"] * 40]
    return [*enumerate(map(" ".join, texts)), (100, None), (101, ""), (102, " \t\n")]


def test_near_duplicate_groups(spark):
    rows = corpus()
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame([*rows, (None, rows[0][1])], DOCS).withColumn("component", F.lit(1))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {k: (len(sets[k]), group[k]) for k in sets}
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_repeated_passages(spark):
    rows = corpus()
    seen: dict[tuple, int] = {}
    expected = {}
    for key, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), key) < key:
                gone.update(range(i, i + 13))
        expected[key] = (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_words, r.kept) for r in found} == expected
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_likelihoods(spark):
    rows = corpus()
    found = class_model.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 3 != 0).collect()
    tokens = {key: [*(text or "").lower().split(), ""] for key, text in rows}
    counts = Counter(t for key, own in tokens.items() if key % 3 for t in own)
    for row in found:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), counts.total())
        assert row.score < 0


def test_likelihoods_do_not_depend_on_what_tasks_know(spark, monkeypatch):
    random = np.random.default_rng(7)
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in random.integers(0, 30, 12))) for i in range(40)], DOCS)
    scores = lambda: {r.doc_id: r.score for r in class_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    monkeypatch.setattr(class_model, "CORE_WORDS", 8)
    expected = scores()
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 16)
    found = scores()
    assert all(math.isclose(found[key], score, rel_tol=1e-9) for key, score in expected.items())


def test_neighbours_are_counted_once_for_all_rounds(spark, monkeypatch):
    numbers = [[0, 1, 0, 1, -2, -5], [1, 1, 0, -5], [-5]] * 3
    expected = Counter()
    for text in numbers:
        expected.update(zip([-5, *text], text))
    texts = spark.createDataFrame([(text,) for text in numbers], "numbers array<int>").repartition(3)
    cells = lambda before, own, n: ((before + 5) * 7 + own + 5, n)
    for at_once in (4, 1 << 20):
        monkeypatch.setattr(class_model, "PAIRS_AT_ONCE", at_once)
        found = class_model._counted(class_model._neighbours(texts), 7, cells)
        assert {(a - 5, b - 5): found[a, b] for a, b in zip(*np.nonzero(found))} == expected


def test_neighbours_are_handed_on_in_small_rows_and_batches(spark):
    pairs = np.arange(300_000)
    batches = list(class_model._packed(pairs, pairs + 1, [0, 0, 250_000, 250_001, 300_000]))
    assert max(batch.nbytes for batch in batches) < 2 << 20
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert max(len(row["pairs"]) for row in rows) <= 32 << 10
    for column, expected in (("pairs", pairs), ("counts", pairs + 1)):
        assert np.array_equal(np.frombuffer(b"".join(row[column] for row in rows), np.int64), expected)
    assert [sum(len(row["pairs"]) for row in rows if row["part"] == part) // 8 for part in range(4)] == [0, 250_000, 1, 49_999]
    words = spark.range(1).select(F.expr("transform(sequence(0, 99999), x -> int(x))").alias("numbers"))
    assert class_model._neighbours(words).agg(F.max(F.length("pairs"))).first()[0] <= 32 << 10


def test_stored_steps_hand_few_megabytes_to_python(spark):
    def count(batches):
        yield from (pa.RecordBatch.from_pydict({"rows": pa.array([batch.num_rows], pa.int64())}) for batch in batches)

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    found = [r["rows"] for r in stored(texts.mapInArrow(count, "rows long"), "batches").collect()]
    assert sum(found) == 40 and max(found) < 12


def test_exchange_finds_words_used_alike():
    bigrams = np.zeros((8, 8))
    for a in range(0, 8, 2):  # even words are followed by odd ones, and odd by even ones
        for b in range(1, 8, 2):
            bigrams[a, b] = bigrams[b, a] = 10
    found = class_model.exchange(bigrams, classes=3)
    assert not set(found[::2]) & set(found[1::2])


def test_bitmaps_never_differ_more_than_their_sets():
    random = np.random.default_rng(6)
    for sizes in ((3, 5), (900, 1100), (1000, 1030), (40, 4000)):
        a, b = (np.unique(random.integers(0, 1 << 63, n, np.uint64)) for n in sizes)
        b = np.union1d(b, a[: len(a) // 2])
        differ = near_duplicates.differing_bits(near_duplicates.wide_bitmap(a), near_duplicates.wide_bitmap(b))
        assert 0 < differ <= len(np.setxor1d(a, b))


def test_nodes_apart_are_compared_after_one_shuffle(spark, scratch):
    """Pairs in different groups, by places and bitmaps; not those of a group, of null shingles or with other bitmaps."""
    entries = [(n, 5, place, shingle, component) for n, component, own in ((1, "a", (7, 8)), (2, "b", (7, 8)), (3, "b", (7, None)), (4, "c", (7, None))) for place, shingle in enumerate(own)]
    spark.createDataFrame(entries, "node long, n_shingles long, place int, shingle long, component string").write.parquet(f"{scratch}/entries")
    bitmaps = [(n, [bits] + [0] * 7) for n, bits in ((1, 0), (2, 1), (3, 0), (4, -1))]
    spark.createDataFrame(bitmaps, "node long, bitmap array<long>").write.parquet(f"{scratch}/bitmaps")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = near_duplicates._apart(*(spark.read.parquet(f"{scratch}/{name}") for name in ("entries", "bitmaps")))
        assert sorted(map(tuple, pairs.collect())) == [(1, 2), (1, 3)]
        final = pairs._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert final.count(" Window [") == 1  # the second side of the join reuses the shuffle of the first
