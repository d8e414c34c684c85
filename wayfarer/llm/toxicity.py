"""Toxicity grades of documents by cumulative-link ordinal regression on the words they contain.

The model gives words and word beginnings a weight each, and every grade above the lowest one a
threshold. The chance that a document's grade is at least k is ``sigmoid(sum of the weights of its
distinct words - threshold k)``, so all grades share the weights, and the sum of these chances is
the expected grade.

The model is fitted on a bounded sample of labelled documents; every document is then scored in the
task that reads it, from its whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from xxhash import xxh3_64_intdigest

from wayfarer.llm.tables import stored
from wayfarer.llm.words import read_corpus_table

#: Labelled documents the model is fitted on at most; the rest of the corpus is only scored.
TRAINING_DOCUMENTS = 10_000
#: Words and their beginnings are hashed to this many features.
FEATURES = 1 << 20
#: Letters of the beginnings of a word that are features beside the word itself.
STEM_LETTERS = (4, 5, 6)
#: A feature gets no weight unless this share of the clean or of the toxic training documents has it.
MIN_SHARE = 0.01
#: A toxic document with more typical features than this is severe.
MILD_FINDS = 8
#: Weight of the squared penalty on the words' weights.
PENALTY = 0.1
#: Documents with at least this expected grade count as toxic.
TOXIC_FROM = 0.5

#: Lower-cases A-Z and turns the other ASCII characters but digits and letters into spaces.
_PLAIN = bytes(c if re.match(rb"[a-z0-9\x80-\xff]", bytes([c])) else 32 for c in bytes(range(256)).lower())


def distinct_words(text: bytes | None) -> set[bytes]:
    """The distinct words of a UTF-8 text, in lower case and without punctuation; none for ``None``."""
    return set(text.translate(_PLAIN).split()) if text else set()


def word_features(word: bytes) -> list[int]:
    """Feature numbers of a word: of itself, and of its beginnings, which inflected forms have in common."""
    letters = word.decode(errors="replace")
    forms = {f"{letters} ", *(letters[:n] for n in STEM_LETTERS if len(letters) >= n)}
    return [xxh3_64_intdigest(f) % FEATURES for f in forms]


def document_features(text: bytes | None) -> list[int]:
    """Features of all distinct words of a text, one after another."""
    return [f for word in sorted(distinct_words(text)) for f in word_features(word)]


@F.arrow_udf(ArrayType(IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([document_features(t.as_py()) for t in texts], pa.list_(pa.int32()))


@dataclass(frozen=True)
class OrdinalModel:
    """One weight for each feature, and one threshold for each grade from 1 up, in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    @cached_property
    def word_weight(self) -> Callable[[bytes], float]:
        """Sum of the weights of a word's features; frequent words are remembered."""
        return lru_cache(1 << 17)(lambda word: float(self.weights[word_features(word)].sum()))

    def expected(self, text: bytes | None) -> float:
        """Expected grade of a text."""
        score = fsum(map(self.word_weight, distinct_words(text)))
        return float(_sigmoid(score - self.thresholds).sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _rows(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All features one after another, and the document that each belongs to."""
    sizes = [len(d) for d in documents]
    return np.concatenate([np.empty(0, np.int32), *documents]), np.repeat(np.arange(len(documents)), sizes)


def telling_features(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features that are at least twice as frequent in clean or in toxic ``documents`` (``toxic``, ``features``), beyond chance.

    Returns their numbers in ascending order, and whether each is typical of toxic documents. Chance differences, of which
    there are many among so many words, would add up in long documents; a standard score of 5 rules them out.
    """
    is_toxic = (F.col("toxic") > 0).cast("long")
    n, toxic = documents.agg(F.count("*"), F.coalesce(F.sum(is_toxic), F.lit(0))).first()
    n_toxic, n_clean = max(toxic, 1), max(n - toxic, 1)
    a, b = F.col("with_toxic") / n_toxic, (F.col("with_any") - F.col("with_toxic")) / n_clean
    overall = F.col("with_any") / max(n, 1)
    chance = F.sqrt(overall * (1 - overall) * (1 / n_toxic + 1 / n_clean)) + 1e-9
    found = (
        documents.select(is_toxic.alias("toxic"), F.explode(F.array_distinct("features")).alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("with_toxic"), F.count("*").alias("with_any"))
        .where((F.greatest(a, b) >= 2 * F.least(a, b)) & (F.greatest(a, b) >= MIN_SHARE) & (F.abs(a - b) >= 5 * chance))
        .select("feature", (a > b).alias("of_toxic"))
        .orderBy("feature")
        .toArrow()  # no more than 1 / MIN_SHARE times the features of an average document
    )
    return found["feature"].to_numpy(), found["of_toxic"].to_numpy()


def severity_grades(documents: list[np.ndarray], toxic: np.ndarray, of_toxic: np.ndarray) -> np.ndarray:
    """Grade yes-or-no labels: 0 for clean documents, 2 for toxic ones with many typical words, else 1.

    ``documents`` have the places of their telling features; ``of_toxic`` tells which of these are typical. So the labels
    give the border between 0 and 1, while "severe" means "with many toxic words". A typical word counts once for
    each of its features that are typical, as a longer match says more.
    """
    features, rows = _rows(documents)
    found = np.bincount(rows, weights=of_toxic[features], minlength=len(documents))
    return np.where(toxic > 0, 1 + (found > MILD_FINDS), 0)


def fit_ordinal(documents: list[np.ndarray], grades: np.ndarray, telling: np.ndarray, penalty: float = PENALTY) -> OrdinalModel:
    """The most likely weights and thresholds for graded documents, with a squared penalty on the weights.

    ``documents`` have the places of their features in ``telling``. Without documents of two grades at least there is nothing
    to tell apart, and every expected grade is next to 0.
    """
    top = int(grades.max(initial=0))
    if top == 0 or grades.min() == top:
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.full(max(top, 1), np.inf))
    columns, rows = _rows(documents)
    above = grades[:, None] >= np.arange(1, top + 1)  # a yes-or-no answer for each threshold

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = x[top:], x[:top]
        score = np.bincount(rows, weights=weights[columns], minlength=len(documents))[:, None] - thresholds
        miss = _sigmoid(score) - above
        slope = np.bincount(columns, weights=miss.sum(axis=1)[rows], minlength=len(telling)) + penalty * weights
        value = (np.logaddexp(0, score) - above * score).sum() + penalty / 2 * weights @ weights
        return value, np.concatenate([-miss.sum(axis=0), slope])

    start = np.zeros(top + len(telling))
    start[:top] = np.log(1 / np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4) - 1)
    best = _minimum(loss, start)
    whole = np.zeros(FEATURES, np.float32)
    whole[telling] = best[top:]
    return OrdinalModel(whole, np.sort(best[:top]))


def _minimum(loss, x: np.ndarray, steps: int = 200, memory: int = 10) -> np.ndarray:
    """Minimise a smooth convex function, which returns value and slope, by limited-memory BFGS."""
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = -slope, []
        for dx, dg in reversed(past):
            shares.append(dx @ way / (dx @ dg))
            way = way - shares[-1] * dg
        way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / np.linalg.norm(slope))
        for (dx, dg), share in zip(past, reversed(shares)):
            way = way + (share - dg @ way / (dx @ dg)) * dx
        size = 1.0
        while True:
            new_value, new_slope = loss(x + size * way)
            if new_value <= value + 1e-4 * size * (slope @ way) or size < 1e-8:
                break
            size /= 2
        dx, dg = size * way, new_slope - slope
        done = value - new_value <= 1e-6 * abs(value)
        x, value, slope = x + dx, new_value, new_slope
        if done:
            break
        if dx @ dg > 1e-12:
            past = [*past, (dx, dg)][-memory:]
    return x


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_DOCUMENTS) -> OrdinalModel:
    """Fit the model on labelled documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``max_rows`` labels are used, chosen by a hash of their id; null labels are not used.
    """
    sample = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_rows)
    )
    # The sample has max_rows small rows at most, so it can go to every task.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = stored(chosen.select("doc_id", "toxic", _features(F.col("text").cast("binary")).alias("features")), "toxicity-sample")
    telling, of_toxic = telling_features(rows)

    @F.arrow_udf(ArrayType(IntegerType()))
    def places(features: pa.Array) -> pa.Array:
        own = [np.asarray(f.values, np.int32) for f in features]
        return pa.array([np.searchsorted(telling, f[np.isin(f, telling)]) for f in own], pa.list_(pa.int32()))

    known = rows.select("doc_id", "toxic", places("features").alias("places")).toArrow()
    known = known.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    documents = [np.asarray(f.values, np.int32) for f in known["places"]]
    toxic = known["toxic"].to_numpy()
    return fit_ordinal(documents, severity_grades(documents, toxic, of_toxic), telling)


def expected_severity(spark: SparkSession, text: Column, model: OrdinalModel) -> Column:
    """Expected grade of each text under the model; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # of a fixed size: one number for each feature

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.expected(t.as_py()) for t in texts], pa.float64())

    return score(text.cast("binary"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade (0 to 2) of every document, and whether it counts as toxic."""
    docs = read_corpus_table(spark, folder, "documents")
    model = train_toxicity(docs, read_corpus_table(spark, folder, "labels"))
    severity = expected_severity(spark, F.col("text"), model)
    return docs.select("doc_id", severity.alias("expected_severity")).withColumn(
        "toxic", F.col("expected_severity") >= TOXIC_FROM
    )
