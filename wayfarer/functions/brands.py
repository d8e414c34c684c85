"""Hotel brand normalisation and star classes.

The brand dictionary is a table (``priority``, ``brand``, ``tier``) of any size. Whether an entry is part of a brand text
is found by equality joins: each distinct text is cut into its substrings of the lengths that entries have, and these are
joined with the entries. Only distinct texts are cut, and there are far fewer of them than sightings.

Rule (applied per row):

1. If ``type_small`` is NULL or contains none of the dictionary's tier labels,
   brand and type are returned unchanged.
2. Otherwise the entry with the smallest priority whose non-empty brand is a
   case-sensitive substring of the row's brand wins: the brand becomes that
   entry's brand and the type becomes its tier.
3. With no such entry (or a NULL or empty brand) the brand becomes ``''`` and
   the type is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Star-class labels searched for in the brand text, with their class:
#: five-star, four-star and three-star hotel.
STAR_LABELS = (("五星级宾馆", 5), ("四星级宾馆", 4), ("三星级宾馆", 3))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_matches(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """For each distinct ``text`` that contains the non-empty brand of an entry, the one with the smallest priority, as ``match``."""
    named = entries.where(F.length("brand") > 0).select("priority", "brand", "tier")
    lengths = named.select(F.collect_set(F.char_length("brand"))).scalar()  # no more values than the longest text has characters
    cut = lambda start: F.transform("lengths", lambda n: F.col("text").substr(start, n))
    parts = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.char_length("text")), cut)))
    known = texts.select("text").where(F.length("text") > 0).dropDuplicates().withColumn("lengths", lengths)
    found = known.select("text", F.explode(parts).alias("brand")).join(named, "brand")
    return found.groupBy("text").agg(F.min(F.struct("priority", "brand", "tier")).alias("match"))


def with_normalized_brand(
    df: DataFrame,
    entries: DataFrame,
    brand: str = "brand",
    type_small: str = "type_small",
    out_brand: str = "norm_brand",
    out_type: str = "norm_type",
    texts: DataFrame | None = None,
) -> DataFrame:
    """Add the canonical brand and type columns under the module's rule; their names may replace the input columns.

    ``texts`` may name a cheaper table than ``df`` that has all its brand texts in the same column.
    """
    matches = first_matches((df if texts is None else texts).select(F.col(brand).alias("text")), entries)
    tiers = entries.select(F.collect_set("tier")).scalar()  # a handful of labels
    rows = df.withColumns({"__text": F.col(brand), "__tiers": tiers}).join(matches.select(F.col("text").alias("__text"), F.col("match").alias("__match")), "__text", "left")
    match = F.col("__match")
    tiered = F.coalesce(F.exists("__tiers", lambda tier: F.coalesce(F.col(type_small).contains(tier), F.lit(False))), F.lit(False))
    norm_brand = F.when(~tiered, F.col(brand)).when(match.isNull(), F.lit("")).otherwise(match["brand"])
    norm_type = F.when(tiered & match.isNotNull(), match["tier"]).otherwise(F.col(type_small))
    kept = [c for c in df.columns if c not in (out_brand, out_type)]
    return rows.select(*kept, norm_brand.alias(out_brand), norm_type.alias(out_type))


def star_class(brand: str | Column) -> Column:
    """5, 4 or 3 when the brand names that star class (highest wins), else 0."""
    b = _col(brand)
    expr = F.lit(0)
    for label, stars in reversed(STAR_LABELS):
        expr = F.when(F.coalesce(b.contains(label), F.lit(False)), F.lit(stars)).otherwise(expr)
    return expr.cast("int")
