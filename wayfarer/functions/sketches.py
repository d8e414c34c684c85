"""Distinct-count estimates with mergeable HyperLogLog sketches.

``approx_distinct`` sizes a DataSketches HLL sketch from the requested
relative standard deviation (about 1.04 / sqrt(2^lgK)). Sketches stay compact
while a group is small, merge across partitions on the map side, and can be
stored with ``hll_sketch_agg`` and combined later with ``hll_union_agg``, so
daily estimates roll up to months without rescanning devices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LG_K, MAX_LG_K = 4, 21


def lg_k_for(rsd: float) -> int:
    """Smallest sketch size (log2 of buckets) whose standard error is at most ``rsd``.

    An error smaller than the largest sketch can keep is refused.
    """
    if rsd <= 0:
        raise ValueError("rsd must be positive")
    lg_k = math.ceil(math.log2((1.04 / rsd) ** 2))
    if lg_k > MAX_LG_K:
        raise ValueError(f"no sketch keeps a standard error of {rsd}; the least is {1.04 / 2 ** (MAX_LG_K / 2):.5f}")
    return max(lg_k, MIN_LG_K)


def distinct_sketch(col: str | Column, rsd: float) -> Column:
    """Sketch of a column's distinct non-NULL values. Hashes are counted, as the sketch itself passes over empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k_for(rsd))


def approx_distinct(col: str | Column, rsd: float) -> Column:
    """Estimated number of distinct non-NULL values, as a long."""
    return F.hll_sketch_estimate(distinct_sketch(col, rsd)).cast("bigint")
