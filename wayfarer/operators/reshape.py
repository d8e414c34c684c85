"""Reshaping: pivoting a measure into columns, concatenating values by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.residency import concat_by_key

__all__ = ["concat_by_key", "pivot_max"]


def pivot_max(df: DataFrame, key: str, column: str, values: list, measure: str) -> DataFrame:
    """One row per key; one column per listed value holding the ``max`` of ``measure``.

    Listing the values up front avoids a pass to discover them, and keys
    without any listed value keep their row with NULLs.
    """
    return df.groupBy(key).pivot(column, values).agg(F.max(measure))
