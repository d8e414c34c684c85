"""Words of a text and hashes of word sequences, shared by the operators that compare texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Inside tasks, texts are UTF-8 bytes, whose ``split()`` cuts at exactly these.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: A word, as a regular expression for Spark's and Python's engines alike.
WORD = r"[^\x20\x09-\x0D]+"

#: Words in a shingle wherever documents are compared by shingles.
SHINGLE_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text, in text order; empty for ``None``."""
    words = text.split() if text else []
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` consecutive words, by the position of its first word."""
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size if count else 0):
        hashes = (hashes + words[offset : offset + count]) * _STEP
    return hashes


def shingles(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of a text's word shingles as sorted hashes, without regard to the case of A-Z.

    A text with fewer than ``size`` words is one shingle; a text without words has none.
    """
    words = word_hashes(text.lower() if text else None)
    return np.unique(window_hashes(words, min(size, max(len(words), 1))))
