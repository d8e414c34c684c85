"""A bitmap of fixed size that tells, while a table is scanned, which rows can have a partner in another table.

Each key sets one bit, chosen by its hash. The bitmap is broadcast in words of 64 bits, so it never has
more than ``bits / 64`` rows, however many keys there are. A row whose bit is unset has no partner for
certain and is gone before any shuffle; of the others a few have none either, which the join itself settles.
With more keys than bits the bitmap lets most rows pass, but never loses one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap. A million broadcast rows at most; enough for some ten million keys.
BITS = 1 << 26


def _slot(keys: list[Column], bits: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(bits))


def _word(slot: Column) -> Column:
    return F.shiftright(slot, 6)


def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))


def key_filter(keys: DataFrame, bits: int = BITS) -> DataFrame:
    """The bitmap of the rows of ``keys``, all columns together forming the key."""
    slot = _slot([F.col(c) for c in keys.columns], bits)
    return (
        keys.select(slot.alias("slot"))
        .groupBy(_word(F.col("slot")).alias("_filter_word"))
        .agg(F.bit_or(_bit(F.col("slot"))).alias("_filter_bits"))
    )


def with_may_match(df: DataFrame, keys: list[Column], found: DataFrame, name: str, bits: int = BITS) -> DataFrame:
    """Adds the boolean ``name``: false for rows whose key is certainly not in the bitmap ``found``."""
    slot = _slot(keys, bits)
    joined = df.join(F.broadcast(found), _word(slot) == F.col("_filter_word"), "left")
    hit = F.coalesce(F.col("_filter_bits").bitwiseAND(_bit(slot)) != 0, F.lit(False))
    return joined.select(*[df[c] for c in df.columns], hit.alias(name))


def may_match(df: DataFrame, keys: list[Column], found: DataFrame, bits: int = BITS) -> DataFrame:
    """The rows of ``df`` whose key may be in the bitmap ``found``."""
    slot = _slot(keys, bits)
    joined = df.join(F.broadcast(found), _word(slot) == F.col("_filter_word"))
    return joined.where(F.col("_filter_bits").bitwiseAND(_bit(slot)) != 0).select(*[df[c] for c in df.columns])
