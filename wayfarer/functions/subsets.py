"""Power-set expansion of small arrays, as a generator expression that stays in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ITEMS = 20


def subset_masks(items: Column, max_items: int = DEFAULT_MAX_ITEMS) -> Column:
    """Array of bit masks 1 .. 2^n - 1 for an array of n items; fails above ``max_items``.

    Failing rather than truncating keeps results whole: a list over the limit
    means the caller's input is not what the operator is meant for.
    """
    n = F.size(items)
    masks = F.sequence(F.lit(1).cast("long"), F.pow(F.lit(2), n).cast("long") - 1)
    return F.when(
        n > max_items,
        F.raise_error(F.concat(F.lit(f"list has more than {max_items} entries: "), n.cast("string"))).cast("array<long>"),
    ).otherwise(masks)


def select_by_mask(items: Column, mask: Column) -> Column:
    """The items whose position bit is set in ``mask``, in their original order."""
    return F.filter(items, lambda x, i: mask.bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0)


def explode_subsets(df: DataFrame, array_col: str, out_col: str = "subset", max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """One row per non-empty subset of ``array_col`` taken by position (2^n - 1 rows).

    A repeated element yields repeated subsets, since positions, not values, are
    chosen. Expand after aggregating to distinct arrays, never per input row.
    """
    items = F.col(array_col)
    return (
        df.withColumn("__mask", F.explode(subset_masks(items, max_items)))
        .withColumn(out_col, select_by_mask(items, F.col("__mask")))
        .drop("__mask")
    )
