"""Text helpers for the delimited exports: trimming, strict integer parsing, list labels.

Patterns end in ``\\z``, the very end of the text; ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters up to U+0020 (spaces, tabs, control characters) at either end.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
#: A decimal integer with an optional sign, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
#: A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: str | Column) -> Column:
    """Remove characters up to U+0020 from both ends (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), EDGE_CONTROL, "")


def split_fields(c: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields (trailing ones included)."""
    import re

    return F.split(_col(c), re.escape(sep), -1)


def is_integer_text(c: str | Column) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def strict_int(c: str | Column, what: str) -> Column:
    """Parse a decimal integer, failing the job on anything else; NULL stays NULL.

    A value that is not an optional sign followed by digits raises an error
    naming ``what``, and so does one outside the range of an integer, whether or not ANSI mode is on.
    """
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when(col.rlike(INTEGER_TEXT) & col.try_cast("int").isNotNull(), col.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), col, F.lit("'"))).cast("int"))
    )


def combination_key(cities: str | Column, sep: str = ",") -> Column:
    """Order-independent label of a list of names: sorted by code point and joined."""
    return F.array_join(F.array_sort(_col(cities)), sep)


def with_combination_key(df, cities: str, out_col: str = "combination", sep: str = ","):
    """Add the order-independent label of the list column ``cities``."""
    return df.withColumn(out_col, combination_key(cities, sep))
