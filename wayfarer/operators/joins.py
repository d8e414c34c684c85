"""Joins that stay balanced when a few keys carry a large share of one side.

Adaptive execution already splits oversized join partitions at run time. For
sessions without it, or keys so hot that one partition would dwarf the rest,
:func:`skew_join` spreads the hot keys explicitly:

1. Keys holding at least ``hot_fraction`` of the large side's rows are found
   with one aggregation. At most ``1 / hot_fraction`` keys can qualify, so the
   list has a proven size bound and is broadcast.
2. Rows of hot keys on the large side get a salt in ``[0, buckets)`` from a hash
   of the row; rows of other keys get salt 0.
3. Rows of hot keys on the small side are repeated once per salt; others once.

Joining on (keys, salt) gives exactly the rows of the plain join, with each hot
key's work divided over ``buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys, hot_fraction: float) -> DataFrame:
    """Key values holding at least ``hot_fraction`` of ``df``'s rows; never more than ``1/hot_fraction`` of them."""
    if not 0 < hot_fraction <= 1:
        raise ValueError("hot_fraction must lie in (0, 1]")
    keys = list(keys)
    threshold = max(1, int(df.count() * hot_fraction))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    return counts.where(F.col("__rows") >= threshold).select(*keys)


def skew_join(
    big: DataFrame,
    small: DataFrame,
    keys,
    hot_fraction: float = 0.01,
    buckets: int = 32,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``keys`` with hot keys of ``big`` salted over ``buckets``.

    ``hot`` may supply the hot key values, found upstream with :func:`hot_keys`
    on a cheaper table of the same keys (for example the raw input with only the
    key column read), so ``big`` itself is not computed twice.
    """
    keys = list(keys)
    found = hot if hot is not None else hot_keys(big, keys, hot_fraction)
    hot = F.broadcast(found.select(*keys).withColumn("__hot", F.lit(True)))
    rest = [c for c in big.columns if c not in keys]
    row_hash = F.xxhash64(*[F.col(c) for c in rest]) if rest else F.lit(0)
    salted_big = big.join(hot, keys, "left").withColumn(
        "__salt", F.when(F.col("__hot"), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    )
    spread = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.join(hot, keys, "left").withColumn("__salt", F.explode(spread))
    joined = salted_big.drop("__hot").join(salted_small.drop("__hot"), [*keys, "__salt"], "inner")
    return joined.drop("__salt")
