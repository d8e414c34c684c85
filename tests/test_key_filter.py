"""The bitmap filter never loses a row that has a partner."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfarer.functions.key_filter import key_filter, may_match, with_may_match


def test_keeps_all_partners_and_drops_most_others(spark):
    keys = spark.range(0, 1000).select(F.col("id").cast("string").alias("k"))
    rows = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("slot"))
    passed = {r.k for r in may_match(rows, [F.col("k")], key_filter(keys)).collect()}
    assert passed >= {str(k) for k in range(1000)} and len(passed) < 1100
    flags = with_may_match(rows, [F.col("k")], key_filter(keys), "hit").collect()
    assert {r.k for r in flags if r.hit} == passed and len(flags) == 5000


def test_a_full_bitmap_lets_all_pass(spark):
    keys = spark.range(0, 3000).toDF("k")
    rows = spark.range(10_000, 10_100).toDF("k")
    assert may_match(rows, [F.col("k")], key_filter(keys, 64), 64).count() == 100


def test_no_keys(spark):
    rows = spark.range(5).toDF("k")
    empty = key_filter(rows.where("k < 0"))
    assert may_match(rows, [F.col("k")], empty).count() == 0
