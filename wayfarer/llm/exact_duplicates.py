"""Exact duplicates among documents, found by reading ever more of ever fewer texts.

Texts count as equal if they are the same after each run of white space is replaced by one space. They are
grouped by length first. Where a length recurs, the hash of the beginning divides its texts further, and only
texts whose length and beginning both recur are hashed in full. Which ones recur is told by bitmaps of a fixed
size, so texts are never shuffled, and a group of any size is summed up where its rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.key_filter import key_filter, may_match, with_may_match
from wayfarer.llm.tables import stored
from wayfarer.llm.words import read_corpus_table

#: A run of white space.
SPACES = r"[\x20\x09-\x0D]+"
#: Characters at the beginning of a text that its first hash covers.
PREFIX = 256


def normalised(text: Column) -> Column:
    """A text with one space for each run of white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _recurring(rows: DataFrame, *columns: str) -> DataFrame:
    """Bitmap of the values that at least two rows share."""
    return key_filter(rows.groupBy(*columns).count().where("count > 1").select(*columns))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", digest_all: bool = False) -> DataFrame:
    """One row for each row of ``docs`` (``key``, ``text``), with the group of equal texts that it belongs to.

    ``keep``: the smallest key of the group; ``group_size``: its rows; ``kept``: true for one row of each group;
    ``digest``: SHA-256 of the normalised text in lower-case hex, null where it was not needed to tell that no other
    text is equal, unless ``digest_all`` asks for it. A null text is empty. Of rows that repeat a key with equal texts
    one is kept; a row without key is kept only if its group has no key at all, and ``keep`` is null then.
    """
    texts = docs.select(F.col(key).alias("key"), normalised(F.col("text")).alias("text"))
    texts = texts.select("key", "text", F.octet_length("text").alias("length"), F.xxhash64(F.left("text", F.lit(PREFIX))).alias("head"))
    heads = stored(texts.select("length", "head"), "heads")
    same_head = _recurring(may_match(heads, [F.col("length")], _recurring(heads, "length")), "length", "head")

    flagged = with_may_match(texts, [F.col("length"), F.col("head")], same_head, "recurs")
    full = F.sha2("text", 256)
    hashed = stored(
        flagged.select(
            "key", "recurs", F.monotonically_increasing_id().alias("row"),
            (full if digest_all else F.when(F.col("recurs"), full)).alias("digest"),
        ),
        "hashed",
    )
    first = F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row")).alias("first")
    groups = stored(
        hashed.where("recurs").groupBy(F.col("digest").alias("group_digest")).agg(first, F.count("*").alias("group_size")), "groups"
    )
    grouped = hashed.where("recurs").join(groups, F.col("digest") == F.col("group_digest")).select(
        "key", F.col("first.key").alias("keep"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    single = hashed.where("NOT recurs").select("key", F.col("key").alias("keep"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return grouped.union(single).withColumnRenamed("key", key)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays, and the digest of its text."""
    found = exact_duplicates(read_corpus_table(spark, folder, "documents"), digest_all=True)
    return found.select("doc_id", F.col("keep").alias("keep_id"), "group_size", "kept", F.col("digest").alias("text_sha256"))
