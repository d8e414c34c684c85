"""Secrets in texts, judged by who has them.

Patterns find candidates. How often a candidate occurs says little, but by whom it is used says much:
a credential in the documents of one owner may well be live, while one that several owners have is an example
that was copied from a manual. So the digests of all candidates are counted over the whole corpus by distinct
owners and repositories. Only digests of the finds leave the task that reads a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored
from wayfarer.llm.words import read_corpus_table

#: Kind, pattern, group of the pattern that is the secret, and least length of this group.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("bearer", r"[Bb]earer\x20+([A-Za-z0-9._~+/=-]+)", 1, 20),
)
#: Kinds that are counted one by one in :func:`secret_spans`.
BASIC = ("assign", "access", "hex")
#: A secret that so many owners have is an example.
COPIED_FROM = 3
#: Matches of a text that are placed together, so that the time for very many of them grows with their number only.
BLOCK = 256

_FINDS = "array<struct<start:int,order:int,end:int,digest:string>>"


def _finds(text: Column, order: int) -> Column:
    """Matches of one pattern as an array of (start, order, end, digest), positions in code points."""
    _, pattern, group, least = PATTERNS[order]
    empty = F.array().cast(_FINDS)

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        secret = F.regexp_extract(part["match"], pattern, group)
        find = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.sha2(secret, 256).alias("digest"))
        return F.struct(
            end.alias("at"),
            F.when(F.char_length(secret) >= least, F.concat(done["finds"], F.array(find))).otherwise(done["finds"]).alias("finds"),
        )

    def add_block(done: Column, block: Column) -> Column:
        begun = F.struct(done["at"].alias("at"), empty.alias("finds"))
        joined = lambda own: F.struct(own["at"].alias("at"), F.concat(done["finds"], F.array(own["finds"])).alias("finds"))
        return F.aggregate(block, begun, step, joined)

    def placed(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda first: F.slice(parts, first, F.lit(BLOCK)))
        none = F.array().cast(f"array<{_FINDS}>").alias("finds")
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none), add_block, lambda done: F.flatten(done["finds"]))

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))  # what stands before each match
        parts = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        return F.when(F.size(matches) > 0, F.transform(F.array(parts), placed)[0]).otherwise(empty)

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), located)[0]


def find_secrets(text: Column) -> Column:
    """All finds of a text as an array of (start, order, end, digest), by start, then in the order of ``PATTERNS``.

    Matches of one kind never overlap. One that is too short is dropped, and the search goes on after it. A null
    text has no finds.
    """
    return F.array_sort(F.concat(*[_finds(F.coalesce(text, F.lit("")), order) for order in range(len(PATTERNS))]))


def scan_secrets(docs: DataFrame, key: str = "doc_id", owner: str = "source", repository: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, its ``finds``, and how many of these are ``n_live`` and ``n_examples``.

    ``finds`` adds to each find the numbers of distinct ``owners`` and ``repositories`` that have the same secret;
    unknown (null) owners and repositories count as one each.
    """
    # A find is a few short values, so this table is far smaller than the texts.
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            F.xxhash64(F.lit("owner"), F.col(owner)).alias("owner"),
            F.xxhash64(F.lit("repository"), F.col(repository)).alias("repository"),
            find_secrets(F.col(text)).alias("finds"),
        ),
        "secrets",
    )
    single = rows.where(F.size("finds") > 0).select("row", "owner", "repository", F.explode("finds").alias("find"))
    digest = F.col("find.digest")
    spread = (
        single.groupBy(digest.alias("digest"))
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    )
    judged = (
        single.join(spread, digest == spread["digest"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("find.start", "find.order", "find.end", "find.digest", "owners", "repositories"))).alias("finds"))
    )
    none = F.array().cast(judged.schema["finds"].dataType)
    finds = F.coalesce(judged["finds"], none)
    count = lambda test: F.size(F.filter("finds", test)).cast("long")
    return (
        rows.join(judged, "row", "left")
        .select(F.col("key").alias(key), finds.alias("finds"))
        .withColumn("n_live", count(lambda f: f["owners"] < COPIED_FROM))
        .withColumn("n_examples", count(lambda f: f["owners"] >= COPIED_FROM))
    )


def _listed(finds: Column) -> Column:
    kind = F.array(*[F.lit(kind) for kind, *_ in PATTERNS])
    return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", kind[f["order"]], f["start"], f["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: finds of each basic kind, a digest of these finds, the spans of all finds, and how many look live."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "source", "text")
    count = lambda order: F.size(F.filter("finds", lambda f: f["order"] == order)).cast("long").alias(f"n_{BASIC[order]}")
    return scan_secrets(docs).select(
        "doc_id",
        *map(count, range(len(BASIC))),
        F.sha2(_listed(F.filter("finds", lambda f: f["order"] < len(BASIC))), 256).alias("base_sha256"),
        _listed(F.col("finds")).alias("spans"),
        "n_live",
        "n_examples",
    )
