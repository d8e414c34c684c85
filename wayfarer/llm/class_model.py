"""Likelihood of texts under a class-based bigram model.

Every word belongs to a class. The chance of a word is the chance of its class after the class of the word
before, times the share the word has in its class. Classes are learned by exchange clustering: a word moves to the
class in which the bigrams of classes become most likely. The most frequent words begin, one after the other, until none
moves. Then all words that are not rare move, many at a time, until the bigrams hardly become more likely.

Word counts cover the whole training part, however large its vocabulary is. The most frequent words are known in all
tasks, the others are looked up by a join, with the same result. Tasks hold one byte for each word with a learned
class. Words seen too seldom to learn from form classes by their characters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructType

from wayfarer.llm.tables import SMALL_BATCHES, stored
from wayfarer.llm.words import read_corpus_table
from wayfarer.session import session_conf

#: Words whose classes are exchanged first, one after the other.
CORE_WORDS = 1024
#: Words that all tasks know; others are looked up by a join.
FREQUENT_WORDS = 1 << 17
#: Words seen less often are rare in any case, so that rare classes tell what to expect of unknown words.
FREQUENT_FROM = 5
#: Learned classes.
CLASSES = 32
#: Classes of rare words: with or without digits, with or without letters beyond ASCII.
RARE_CLASSES = 4
#: The class of text ends; a text begins after one.
END_CLASS = CLASSES + RARE_CLASSES
ALL_CLASSES = END_CLASS + 1
#: Stands for the class of a word that has none yet.
NO_CLASS = ALL_CLASSES
#: Exchange ends when the log-likelihood grows by less than this for each bigram.
SETTLED = 0.001
#: Words of texts that a task looks at together.
AT_ONCE = 1 << 18
#: Pairs of neighbours that a task counts before it hands them on.
PAIRS_AT_ONCE = 1 << 21
#: Pairs of neighbours in a stored row. Parquet files get pages of a hundred rows at least, and Java keeps the memory of large ones.
PAIRS_IN_ROW = 1 << 11
#: Pairs of neighbours that a task hands on together, as Java keeps the memory of larger batches.
PAIRS_IN_BATCH = 1 << 16
#: Parts of a unit in which log-likelihoods are summed up.
FINENESS = 256
#: Distinct words a task counts before it hands them on.
COUNTED_AT_ONCE = 1_000_000
#: The number of text ends. Rare words have those from -1 down to the one above it, by class.
END_NUMBER = -1 - RARE_CLASSES
#: Stands for the end of a text among the words, none of which is empty.
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case, then the end."""
    return [*(text or b"").lower().split(), END]


def rare_class(word: bytes) -> int:
    return CLASSES + (not word.isascii()) + 2 * (word.translate(None, b"0123456789") != word)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word``, ``rare`` (its class among rare words) and ``n``, its count in ``text``."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        columns = [pa.array(words, pa.binary()), pa.array(map(rare_class, words), pa.int32()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "rare", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return texts.select("text").mapInArrow(count, "word binary, rare int, n long").groupBy("word", "rare").agg(F.sum("n").alias("n"))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts in a row, and where each text begins."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The numbers of all texts in a row, ``AT_ONCE`` at a time, each with the ones before and after it.

    Each text begins after the end of another.
    """
    numbers = np.concatenate([[END_NUMBER], _flat(column)[0], [END_NUMBER]]).astype(np.int32)
    for start in range(1, len(numbers) - 1, AT_ONCE):
        end = min(start + AT_ONCE, len(numbers) - 1)
        yield numbers[start - 1 : end - 1], numbers[start:end], numbers[start + 1 : end + 1]


def _merged(pairs: list[np.ndarray], counts: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``pairs`` in order, and how often each occurs; with ``counts``, a pair stands for so many."""
    if counts is None:
        return np.unique(np.concatenate(pairs), return_counts=True)
    every = np.concatenate(pairs)
    order = np.argsort(every)
    every = every[order]
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[starts], np.add.reduceat(np.concatenate(counts)[order], starts)


def _packed(pairs: np.ndarray, counts: np.ndarray, cuts: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """``pairs`` and their ``counts`` as bytes in small rows, each from one ``part``, as the arrays are cut into."""
    rows = [(part, i, min(i + PAIRS_IN_ROW, end)) for part, (start, end) in enumerate(pairwise(cuts)) for i in range(start, end, PAIRS_IN_ROW)]
    for _, some in groupby(rows, lambda row: row[1] // PAIRS_IN_BATCH):
        parts, starts, ends = zip(*some)
        columns = [pa.array([x[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()) for x in (pairs, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *columns], ["part", "pairs", "counts"])


def _neighbours(texts: DataFrame) -> DataFrame:
    """How often each word has each other one before or after it, in long arrays kept as bytes.

    The upper half of a number in ``pairs`` is the word, counted from the last rare class on. The lower half is twice
    its neighbour, plus one if that comes after it. ``counts`` tells how often. Pairs are dealt out by word, so that a
    word's sums are few wherever they are added up. Texts are read only once for this, however often words move.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(pairs: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = (pairs >> 32) % parts
        order = np.argsort(part, kind="stable")
        return _packed(pairs[order], counts[order], np.searchsorted(part[order], np.arange(parts + 1)).tolist())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for piece in _pieces(batch.column(0)):
                before, own, after = (x.astype(np.int64) - END_NUMBER for x in piece)
                held += [own << 32 | 2 * before, (own << 32 | 2 * after + 1)[piece[1] >= 0]]
                if sum(map(len, held)) > PAIRS_AT_ONCE:
                    yield from deal(*_merged(held))
                    held = []
        if held:
            yield from deal(*_merged(held))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        n_held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            pairs, counts = held.pop()
            for batch in _packed(pairs, counts, [0, len(pairs)]):
                yield batch.select(["pairs", "counts"])

        for batch in batches:
            for row in zip(*batch.columns):
                held.append(tuple(np.frombuffer(x.as_buffer(), np.int64) for x in row))
                n_held += len(held[-1][0])
                if n_held > PAIRS_AT_ONCE:
                    held = [_merged(*map(list, zip(*held)))]
                    if len(held[0][0]) > PAIRS_AT_ONCE // 2:
                        yield from rows()
                    n_held = sum(len(pairs) for pairs, _ in held)
        if held:
            held = [_merged(*map(list, zip(*held)))]
            yield from rows()

    dealt = texts.mapInArrow(count, "part int, pairs binary, counts binary").repartition("part").select("pairs", "counts")
    return stored(dealt.mapInArrow(merge, "pairs binary, counts binary"), "neighbours")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, their neighbours as numbered in the lower half of pairs, and counts of :func:`_neighbours`."""
    for batch in batches:
        pairs, counts = (np.frombuffer(b"".join(column.to_pylist()), np.int64) for column in batch.columns)
        yield (pairs >> 32) + END_NUMBER, pairs & 0xFFFFFFFF, counts


def _counted(neighbours: DataFrame, size: int, cells) -> np.ndarray:
    """A square matrix of how often words follow others, added up by the cells that ``cells`` returns with their counts.

    Each task counts in a matrix of its own, so that no more than that leaves it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)  # whole numbers
        for own, neighbour, n in _unpacked(batches):
            is_before = neighbour % 2 == 0
            cell, weights = cells(neighbour[is_before] // 2 + END_NUMBER, own[is_before], n[is_before])
            total += np.bincount(cell, weights, minlength=size * size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found].astype(np.int64))], ["cell", "n"])

    with session_conf(neighbours.sparkSession, SMALL_BATCHES):
        rows = neighbours.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size)
    matrix[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return matrix.reshape(size, size)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each word, given how often each word follows each other one.

    Words begin in classes dealt out by rank. Each in turn is taken out of its class and put where the bigrams of
    classes are most likely, until none moves.
    """
    of = np.arange(len(bigrams)) % classes
    members = np.eye(classes)[of]
    between = members.T @ bigrams @ members
    moved = True
    while moved:
        moved = False
        for word, old in enumerate(of.copy()):
            itself = bigrams[word, word]
            after = np.bincount(of, weights=bigrams[word], minlength=classes)
            before = np.bincount(of, weights=bigrams[:, word], minlength=classes)
            after[old] -= itself
            before[old] -= itself
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= itself
            own = np.diag(between)
            gain = (_entropy(between + after) - _entropy(between)).sum(axis=1) + (_entropy(between.T + before) - _entropy(between.T)).sum(axis=1)
            gain += _entropy(own + after + before + itself) - _entropy(own + after) - _entropy(own + before) + _entropy(own)
            for side, total in ((1, after.sum() + itself), (0, before.sum() + itself)):
                size = between.sum(axis=side)
                gain -= _entropy(size + total) - _entropy(size)
            new = int(np.argmax(gain))
            if gain[new] - gain[old] < 1e-3:  # may be rounding, and words must not move in circles
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
            of[word] = new
            moved |= new != old
        if not moved:
            break
    return of


def _numbered(words: DataFrame) -> DataFrame:
    """Adds ``number`` to ``word`` and ``n``: 0 for the most frequent word, and so on."""
    ordered = stored(words.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "numbers")
    part = F.shiftright("id", 33)
    sizes = sorted(map(tuple, ordered.groupBy(part).count().collect()))
    starts = dict(zip((p for p, _ in sizes), np.cumsum([0] + [n for _, n in sizes]).tolist()))
    start = F.element_at(F.create_map(*(F.lit(x) for pair in starts.items() for x in pair)), part) if starts else F.lit(0)
    return ordered.select("word", "n", (start + F.col("id").bitwiseAND((1 << 33) - 1)).cast("int").alias("number"))


def _learned(neighbours: DataFrame, n_words: int) -> np.ndarray:
    """The class of each word that is not rare, by number, then those of rare words and text ends, from the last back."""
    share = neighbours.sparkSession.sparkContext.broadcast
    n_core = min(CORE_WORDS, n_words)
    fixed = np.arange(CLASSES, ALL_CLASSES, dtype=np.int8)[::-1]
    width = NO_CLASS + 1

    def core_bigrams(before: np.ndarray, own: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = (before >= 0) & (before < n_core) & (own >= 0) & (own < n_core)
        return before[both] * n_core + own[both], n[both]

    def class_bigrams(of: np.ndarray) -> np.ndarray:
        shared = share(of)
        return _counted(neighbours, width, lambda before, own, n: (shared.value[before].astype(np.int64) * width + shared.value[own], n))[:NO_CLASS, :NO_CLASS]

    def best_classes(of: np.ndarray, between: np.ndarray, first: int = 0, step: int = 1) -> np.ndarray:
        """Moves every ``step``-th word, from ``first`` on, to the class that its neighbours' classes make most likely."""
        after, before = (np.log((m + 0.1) / (m + 0.1).sum(axis=1, keepdims=True))[:CLASSES] for m in (between, between.T))
        none = np.zeros((1, CLASSES))
        # Classes of neighbours, first those before a word and then those after it, in the order in which pairs number them.
        beside = np.roll(of, -END_NUMBER).astype(np.int64)
        shared = share((np.stack([beside, beside + width], axis=1).ravel(), np.concatenate([before.T, none, after.T, none])))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            beside, table = shared.value
            for own, neighbour, n in _unpacked(batches):
                at = np.flatnonzero((own >= 0) & (own % step == first))
                words, row = np.unique(own[at], return_inverse=True)
                cells = np.bincount(row * 2 * width + beside[neighbour[at]], n[at], minlength=len(words) * 2 * width)
                sums = cells.reshape(-1, 2 * width) @ table
                # Whole numbers add up to the same sums in any order.
                sums = np.rint((sums - sums.max(axis=1, keepdims=True)) * FINENESS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.int32()), *map(pa.array, sums.T)], names=["word", *names])

        names = [f"c{i}" for i in range(CLASSES)]
        rows = neighbours.mapInArrow(add_up, ", ".join(["word int", *(f"{c} long" for c in names)]))
        sums = rows.groupBy("word").agg(*(F.sum(c).alias(c) for c in names))
        best = F.array_position(F.array(*names), F.greatest(*names)) - 1
        found = stored(sums.select("word", best.cast("byte").alias("class")), "classes").toArrow()
        new = of.copy()
        new[found["word"].to_numpy()] = found["class"].to_numpy()
        return new

    core = exchange(_counted(neighbours, n_core, core_bigrams)) if n_words else np.zeros(0)
    of = np.concatenate([core, np.full(n_words - n_core, NO_CLASS), fixed]).astype(np.int8)
    if not n_words:
        return of
    of = best_classes(of, class_bigrams(of))
    between = class_bigrams(of)
    likelihood = lambda m: _entropy(m).sum() - _entropy(m.sum(axis=0)).sum() - _entropy(m.sum(axis=1)).sum()
    turn, still = 0, 0
    while still < 2:
        # Every other word stays, since neighbours that move at once can miss each other.
        new = best_classes(of, between, turn, 2)
        moved = class_bigrams(new)
        gain = likelihood(moved) - likelihood(between)
        still = 0 if gain > SETTLED * between.sum() else still + 1
        if gain > 0:
            of, between = new, moved
        turn = 1 - turn
    return of


def _encoded(docs: DataFrame, vocabulary: DataFrame, numbered: DataFrame, ends: int) -> DataFrame:
    """Texts as ``numbers`` of their words; rare words and ends have negative ones.

    ``n_known`` counts the words of the training part, ``base`` sums up the logarithms of their counts plus one, and
    ``own`` those of the counts that tell a word's share in its class.
    """
    top = numbered.where(F.col("number") < FREQUENT_WORDS).toArrow().sort_by("number")
    counts = top["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(({w: i for i, w in enumerate(top["word"].to_pylist())}, np.log10(counts + 1), np.log10(counts)))
    first = StructType().add("numbers", ArrayType(IntegerType())).add("n_known", LongType()).add("base", DoubleType()).add("own", DoubleType())
    first = first.add("others", ArrayType(BinaryType())).add("rare", ArrayType(IntegerType()))

    @F.arrow_udf(first)
    def begun(column: pa.Array) -> pa.Array:
        known, plus_one, plain = shared.value
        rows = []
        for text in column:
            words = tokens(text.as_py())[:-1]
            others: dict[bytes, int] = {}
            # Words to look up have numbers below that of the end, by their place among them.
            numbers = np.fromiter(map(known.get, words, repeat(END_NUMBER)), np.int32, len(words))
            for i in np.flatnonzero(numbers == END_NUMBER).tolist():
                numbers[i] -= 1 + others.setdefault(words[i], len(others))
            numbers = np.append(numbers, np.int32(END_NUMBER))
            at = numbers[numbers >= 0]
            rows.append((numbers, len(at) + (ends > 0), plus_one[at].sum() + np.log10(ends + 1), plain[at].sum(), list(others), [CLASSES - 1 - rare_class(w) for w in others]))
        types = [pa.list_(pa.int32()), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int32())]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names=first.names)

    rows = stored(docs.withColumn("begun", begun("text")).select("row", "key", "training", "begun.*"), "texts")
    rest = vocabulary.where(F.length("word") > 0).join(numbered.select("word", "number"), "word", "left").where(f"number is null or number >= {FREQUENT_WORDS}")
    looked_up = (
        rows.select("row", F.posexplode("others").alias("place", "word")).join(rest.select("word", "n", "number"), "word")
        .groupBy("row").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("counts"), F.collect_list(F.coalesce("number", F.lit(-1))).alias("found"))
    )
    second = StructType().add("numbers", ArrayType(IntegerType())).add("n_known", LongType()).add("base", DoubleType()).add("own", DoubleType())

    @F.arrow_udf(second)
    def ended(numbers: pa.Array, rare: pa.Array, places: pa.Array, counts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, classes, *others in zip(numbers, rare, places, counts, found):
            text, classes = (x.values.to_numpy().copy() for x in (text, classes))
            sums = (0, 0.0, 0.0)
            open_ = text < END_NUMBER
            slots = END_NUMBER - 1 - text[open_]
            if others[0].is_valid:
                at, n, number = (x.values.to_numpy() for x in others)
                times = np.bincount(slots, minlength=len(classes))[at]
                sums = (times.sum(), times @ np.log10(n + 1), times @ np.log10(n + (number < 0)))
                classes[at] = np.where(number < 0, classes[at], number)
            text[open_] = classes[slots]
            rows.append((text, *sums))
        types = [pa.list_(pa.int32()), pa.int64(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], names=second.names)

    joined = rows.drop("others").join(looked_up, "row", "left").withColumn("ended", ended("numbers", "rare", "places", "counts", "found"))
    return stored(joined.select("key", "training", "ended.numbers", *((F.col(c) + F.col(f"ended.{c}")).alias(c) for c in ("n_known", "base", "own"))), "encoded")


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs`` (``key``, ``text``): likelihoods learned from the rows for which ``training`` is true.

    ``score`` is the log10 probability of the text and its end; ``base_score`` is that under a model of single words
    with one added to each count. ``n_tokens`` and ``n_known`` count its words and its end, and those of them in the
    training part, which has ``train_tokens``. A null text is empty. Without training rows, every word is unknown.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col("text").cast("binary").alias("text"), training.alias("training"))
    vocabulary = stored(_word_counts(texts.where("training")), "words")
    is_word = F.length("word") > 0
    is_frequent = (F.col("n") >= FREQUENT_FROM) & is_word
    numbered = _numbered(vocabulary.where(is_frequent).select("word", "n"))
    total = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words"), F.count_if(is_frequent).alias("frequent"), F.coalesce(F.sum(F.when(~is_word, F.col("n"))), F.lit(0)).alias("ends")).first()
    encoded = _encoded(texts, vocabulary, numbered, total["ends"])
    neighbours = _neighbours(encoded.where("training").select("numbers"))
    of = _learned(neighbours, total["frequent"])
    shared = docs.sparkSession.sparkContext.broadcast(of)

    steps = lambda before, own: shared.value[before].astype(np.int64) * ALL_CLASSES + shared.value[own]
    moves = _counted(neighbours, ALL_CLASSES, lambda before, own, n: (steps(before, own), n))
    sizes = moves.sum(axis=0)
    moves += 0.5
    moves = np.log10(moves / moves.sum(axis=1, keepdims=True))

    # A word's share in its class is its own count, which the texts have summed up, by the size of the class.
    rare_words = {r["rare"]: r["words"] for r in vocabulary.where(~is_frequent & is_word).groupBy("rare").agg(F.count("*").alias("words")).collect()}
    for number in range(CLASSES, END_CLASS):
        sizes[number] += rare_words.get(number, 0) + 1
    sizes[END_CLASS] = 1
    chances = (moves - np.log10(np.maximum(sizes, 1))).ravel()

    @F.arrow_udf(DoubleType())
    def scored(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.float64())
        numbers, starts = _flat(column)
        return pa.array(np.add.reduceat(chances[steps(np.append(END_NUMBER, numbers[:-1]), numbers)], starts))

    n_tokens = F.size("numbers").cast("long")
    scores = encoded.select(
        F.col("key").alias(key), "training", n_tokens.alias("n_tokens"), "n_known", F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("base") - n_tokens * F.log10(F.lit(float(total["n"] + total["words"] + 1)))).alias("base_score"),
        (F.col("own") + scored("numbers")).alias("score"),
    )
    return stored(scores, "scores")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that has not seen one in seven of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
