"""Removal of passages that an earlier document has already, by relative Lempel-Ziv parsing.

Every document is parsed relative to all documents with smaller keys: from left to right, each factor is
extended word by word for as long as the next window of ``WINDOW`` words is in the index of those documents.
Factors are that long at least, or they are no duplicates. A factor may begin inside the one before, where
the sources of the two overlap, so boundaries are checked by window and no covered word is missed.

The index is built in two steps, so that most of the corpus never has to be shuffled. Each window has an anchor,
the smallest hash among the shorter word runs in it; equal windows have equal anchors. Documents first exchange
anchors, of which there is one for about five words. Only windows whose anchor another document has as well
are then indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from wayfarer.llm.tables import stored
from wayfarer.llm.words import read_corpus_table, window_hashes, word_hashes

#: Words in a window, the shortest passage that counts as a repeat.
WINDOW = 13
#: Words in the runs of which a window's anchor is one. There are eight of them in a window.
ANCHOR_WORDS = WINDOW - 7

_PARSED = (
    StructType()
    .add("n_words", LongType())
    .add("spans", ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType())))
    .add("kept", StringType())
)
_LONGS = pa.list_(pa.int64())


def _anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of each window."""
    least = window_hashes(words, ANCHOR_WORDS)
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    return least


def factors(known: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of indexed windows, as spans of the words they cover; neighbours may overlap."""
    at = np.flatnonzero(known)
    cuts = np.flatnonzero(np.diff(at) > 1)
    return [(int(a), int(b) + WINDOW) for a, b in zip(at[np.r_[0, cuts + 1]], at[np.r_[cuts, -1]])] if len(at) else []


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


@F.arrow_udf(ArrayType(LongType()))
def _own_anchors(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(_anchors(word_hashes(t.as_py()))).view(np.int64) if t.is_valid else [] for t in texts], _LONGS)


@F.arrow_udf(ArrayType(LongType()))
def _own_windows(texts: pa.Array, anchors: pa.Array) -> pa.Array:
    rows = []
    for text, shared in zip(texts, anchors):
        words = word_hashes(text.as_py())
        wanted = np.isin(_anchors(words).view(np.int64), shared.values.to_numpy())
        rows.append(np.unique(window_hashes(words, WINDOW)[wanted]).view(np.int64))
    return pa.array(rows, _LONGS)


@F.arrow_udf(_PARSED)
def _parsed(texts: pa.Array, known: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, known):
        words = (text.as_py() or b"").split()
        spans = []
        if own.is_valid:
            windows = window_hashes(word_hashes(text.as_py()), WINDOW).view(np.int64)
            spans = _merged(factors(np.isin(windows, own.values.to_numpy())))
        kept, done = [], 0
        for start, end in spans:
            kept += words[done:start]
            done = end
        rows.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "kept": b" ".join(kept + words[done:]).decode(errors="replace")})
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.string())])
    return pa.array(rows, kind)


def _several(rows: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` occurs under several keys, and the smallest of these.

    Rows are dealt out by value once; counting and joining both use that.
    """
    dealt = rows.repartition(value)
    first = dealt.groupBy(value).agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    return dealt.join(first.drop("last"), value)


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs`` (``key``, ``text``): ``n_words``, the repeated ``spans`` of words, and the ``kept`` text.

    A word goes if it is in a window of ``WINDOW`` words that a document with a smaller key has, too. Windows are
    judged on the input, not on what is left of it. Kept words are joined by one space. A null text is empty. A
    row without key keeps all its words and takes none from others; rows that repeat a key do not repeat each other.
    """
    texts = docs.select(F.col(key).alias("key"), F.col("text").cast("binary").alias("text"))
    anchors = texts.where("key IS NOT NULL").select("key", F.explode(_own_anchors("text")).alias("anchor"))
    shared = stored(_several(anchors, "anchor").select("key", "anchor"), "anchors")
    wanted = shared.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))  # as many as its text has at most
    windows = texts.join(wanted, "key").select("key", F.explode(_own_windows("text", "anchors")).alias("window"))
    known = stored(_several(windows, "window").where("first < key").select("key", "window"), "windows")
    own = known.groupBy("key").agg(F.collect_set("window").alias("windows"))
    return texts.join(own, "key", "left").select(F.col("key").alias(key), _parsed("text", "windows").alias("parsed")).select(key, "parsed.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its words, how many of them repeat an earlier document, and a digest of the others."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
