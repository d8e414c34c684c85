"""A training mix of several sources whose shares change in the course of training.

Every source gets a target number of words and a schedule: the rate at which training draws from it
at time t, from 0 to 1, is ``target * (1 + tilt * (2t - 1))``. Its integral is the source's cumulative
demand. The source's documents are laid end to end in a random but repeatable order, a second time if
the target is larger than the source; a document's training position is the time at which the
cumulative demand reaches it. Sorting all documents by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.words import read_corpus_table, word_count

#: Weights of the sources in their order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: How each source's rate changes from beginning to end: falling, steady and rising, repeated likewise.
TILTS = (-0.5, 0.0, 0.5)
#: Words in the mix, as a multiple of the words in the corpus.
MIX_SHARE = 1.5
#: No source, and no document, is taken more often than this.
MAX_REPEATS = 2
#: What the mix adds to a table of documents.
MIX_COLUMNS = ("size", "source_size", "target", "taken", "copies")
#: Documents of a source are numbered in so many blocks, each of which one task can sort.
BLOCKS = 1 << 14


def source_targets(sizes: DataFrame, share: float = MIX_SHARE, weights: tuple = WEIGHTS, tilts: tuple = TILTS) -> DataFrame:
    """Target and tilt of each source, from one row of (``source_key``, ``source_size``) for each source.

    ``share`` times the sum of all sizes is shared out by weight. A target stops at ``MAX_REPEATS`` times
    its source's size and the excess goes to the others by weight, until none is above. This is the
    same as filling all sources at rates in proportion to their weights, so those that are full first
    come first here: each row's ``level`` is what is left for it and all later ones, per unit of weight.
    """
    ordered = Window.orderBy("source_key")
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("rank") % len(values) + 1)
    return (
        sizes.withColumn("rank", (F.row_number().over(ordered) - 1).cast("int"))
        .withColumn("weight", pick([float(w) for w in weights]))
        .withColumn("tilt", pick([float(t) for t in tilts]))
        .withColumn("cap", F.col("source_size") * float(MAX_REPEATS))
        .withColumn("full_before", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weight_before", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn(
            "level",
            (share * F.sum("source_size").over(everything) - F.col("full_before"))
            / (F.sum("weight").over(everything) - F.col("weight_before")),
        )
        .withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
        .withColumn("common_level", F.min(F.when(F.col("open"), F.struct("full_before", "level"))).over(everything)["level"])
        .select(
            "source_key", "source_size", "tilt",
            F.when(F.col("open"), F.col("common_level") * F.col("weight")).otherwise(F.col("cap")).alias("target"),
        )
    )


def _time_of(demand: Column, tilt: Column) -> Column:
    """The time at which a share ``demand`` of the target is reached: tilt*t^2 + (1-tilt)*t = demand."""
    return F.when(tilt == 0, demand).otherwise(
        (F.sqrt(F.pow(1 - tilt, 2) + 4 * tilt * demand) - (1 - tilt)) / (2 * tilt)
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", share: float = MIX_SHARE) -> DataFrame:
    """``docs`` (with ``source`` and ``text``) and how the mix uses each row, in added columns.

    ``size``: words of the text; ``source_size`` and ``target``: words of its source and those the mix
    should take from it; ``taken``: words the mix takes from this row, repeats counted; ``copies``: an array
    with ``position`` (0 to 1) and ``words`` of each time the row is used. A source's last copy is cut so that
    its taken words sum up to its target, rounded. Null is a source of its own and comes last; texts that are
    null or without words are not taken. Input columns with the added names are replaced. Equal rows are
    separate documents, and only their order among each other is left open.
    """
    own = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in MIX_COLUMNS}  # so that no name can clash
    rows = docs.select(
        *[F.col(c).alias(name) for c, name in own.items()],
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit("mix"), F.col(key)).alias("shuffle"),
        F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")).alias("place"),
    ).withColumn("own_block", F.pmod("shuffle", F.lit(BLOCKS)))
    blocks = rows.groupBy(F.col("place").alias("source_key"), F.col("own_block").alias("block")).agg(F.sum("size").alias("block_size"))
    targets = source_targets(blocks.groupBy("source_key").agg(F.sum("block_size").alias("source_size")), share)
    earlier = Window.partitionBy("source_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0))).join(targets, "source_key")
    inside = Window.partitionBy("place", "own_block").orderBy("shuffle", "size", own[key]).rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.round("target").cast("long")
    start = F.col("block_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    words_of = lambda n: F.greatest(F.lit(0), F.least(F.col("size"), wanted - F.col("start") - n * F.col("source_size")))
    copy = lambda n: F.struct(
        _time_of((F.col("start") + n * F.col("source_size") + words_of(n) / 2) / wanted, F.col("tilt")).alias("position"),
        words_of(n).alias("words"),
    )
    return (
        rows.join(starts.hint("shuffle_hash"), (F.col("place") == F.col("source_key")) & (F.col("own_block") == F.col("block")))
        .withColumn("start", start)
        .withColumn("copies", F.when(F.col("size") > 0, F.filter(F.array(*[copy(n) for n in range(MAX_REPEATS)]), lambda c: c["words"] > 0)).otherwise(F.array()))
        .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]))
        .select(*[F.col(name).alias(c) for c, name in own.items()], *MIX_COLUMNS)
    )


def training_order(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: a row of ``docs`` for each time it is used, sorted by ``position``.

    ``words`` has the number of words to take; it is below the text's only where a source's target cuts a copy.
    """
    kept = [c for c in docs.columns if c not in (*MIX_COLUMNS, "position", "words")]
    return mix_sources(docs, key).select(*kept, F.inline("copies")).orderBy("position", key)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words the training mix takes, and when.

    Documents come in the order in which training first reaches them, those that it never uses last.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "source", "text")
    mix = mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", F.col("copies.position").alias("positions"))
    return mix.orderBy(F.array_min("positions").asc_nulls_last(), "doc_id")
