"""Intermediate tables and groups of connected documents, for operators that work in several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import new_work_dir, session_conf

#: Lets Spark remove the shuffle files of a finished query.
_CLEAN_UP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Hands rows to Python functions two megabytes at a time, since these and Java need a multiple of that in memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder, and read it from there from now on.

    This cuts the lineage: a lost executor costs no more than its own running tasks. The shuffle files
    behind the table are of no use any more, so they are removed at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    with session_conf(spark, _CLEAN_UP | SMALL_BATCHES):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): each ``member`` and the smallest node it is connected with, its ``component``.

    In each round every node passes the smallest node it knows to its larger neighbours, then keeps
    only its link to the smallest one, so that chains shorten by half and more. Links with null are left out.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    known = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(down, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(inward.union(down).where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            ends = edges.select("b", "b").distinct()
            return edges.select(F.col("a").alias("member"), F.col("b").alias("component")).union(ends)
        known = state
