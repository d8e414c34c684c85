"""Delimited travel-fact files awaiting load into the warehouse fact table.

Each non-empty line is split on every comma, without quoting. A line loads when
it has exactly 14 fields in fact-column order and every field fits its column:
integers for the four id columns, decimal numbers for the coordinates, a
``yyyy-MM-dd`` date, and at most :data:`MAX_TEXT_LENGTH` characters for text.
An empty field is NULL. Lines that fail are returned with the first failed test
as the reason, so a load never drops a line silently.

Files that this library writes itself are escaped (:func:`fact_lines`), so that every value comes back as it was: a
backslash stands before a backslash, ``c`` for a comma, ``n`` and ``r`` for the line breaks, and ``N`` for NULL.
They hold no other comma or line break, so they are split just like the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.text import DECIMAL_TEXT, INTEGER_TEXT, split_fields
from wayfarer.sources.files import drop_empty_lines

#: Width of the warehouse's text columns.
MAX_TEXT_LENGTH = 256

#: Fact columns in file order, with their types.
FACT_FIELDS = (
    ("tdid", "string"),
    ("scenery_id", "int"),
    ("travel_type", "int"),
    ("month_id", "int"),
    ("id", "int"),
    ("poiid", "string"),
    ("name", "string"),
    ("address", "string"),
    ("lat", "double"),
    ("lng", "double"),
    ("province", "string"),
    ("city", "string"),
    ("district", "string"),
    ("date_id", "date"),
)

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


_ESCAPES = ((",", r"\c"), ("\n", r"\n"), ("\r", r"\r"))
_NULL = r"\N"
#: Decimal values that are not written as numbers.
_NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def _escaped(value: Column) -> Column:
    value = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for plain, escape in _ESCAPES:
        value = F.replace(value, F.lit(plain), F.lit(escape))
    return F.coalesce(value, F.lit(_NULL))


def _unescaped(field: Column) -> Column:
    """What was escaped; between doubled backslashes, which are split off first, every backslash begins an escape."""

    def plain(part: Column) -> Column:
        for value, escape in _ESCAPES:
            part = F.replace(part, F.lit(escape), F.lit(value))
        return part

    return F.when(field != _NULL, F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\"))


def fact_lines(facts: DataFrame) -> DataFrame:
    """Fact rows as escaped text lines, in the column ``line``; doubles are written so that they come back exactly."""
    return facts.select(F.concat_ws(",", *[_escaped(F.col(name)) for name, _ in FACT_FIELDS]).alias("line"))


def _field_check(name: str, kind: str, value: Column, max_text: int) -> tuple[Column, Column, str]:
    """(parsed value, failure predicate, reason) for one non-empty field."""
    if kind == "int":
        parsed = value.try_cast("int")
        bad = ~value.rlike(INTEGER_TEXT) | parsed.isNull()
        return parsed, bad, f"{name} is not an integer"
    if kind == "double":
        parsed = value.try_cast("double")
        bad = ~value.rlike(DECIMAL_TEXT) | parsed.isNull()
        return parsed, bad, f"{name} is not a decimal number"
    if kind == "date":
        parsed = F.try_to_date(value, "yyyy-MM-dd")
        bad = ~value.rlike(_DATE_TEXT) | parsed.isNull()
        return parsed, bad, f"{name} is not a yyyy-MM-dd date"
    bad = F.length(value) > max_text
    return value, bad, f"{name} is longer than {max_text} characters"


def parse_fact_lines(lines: DataFrame, line_col: str = "line", max_text: int = MAX_TEXT_LENGTH, escaped: bool = False) -> DataFrame:
    """Typed fact columns plus ``line`` and ``reason`` (NULL when the line loads).

    With ``escaped``, the lines are those of :func:`fact_lines`. Each line is split once, and each field unescaped once,
    in columns of their own that all checks read.
    """
    n = len(FACT_FIELDS)
    split = drop_empty_lines(lines, line_col).select(F.col(line_col).alias("line"), split_fields(F.col(line_col), ",").alias("fields"))
    texts = [F.get("fields", F.lit(i)) for i in range(n)]
    texts = [(_unescaped(text) if escaped else text).alias(name) for text, (name, _) in zip(texts, FACT_FIELDS)]
    named = split.select("line", F.size("fields").alias("found"), *texts)
    reason = F.when(F.col("found") != n, F.concat(F.lit(f"expected {n} fields, found "), F.col("found").cast("string")))
    values = []
    for name, kind in FACT_FIELDS:
        raw = F.col(name)
        present = raw.isNotNull() if escaped else F.coalesce(F.length(raw) > 0, F.lit(False))
        parsed, bad, why = _field_check(name, kind, raw, max_text)
        bad = bad & ~raw.isin(*_NOT_FINITE) if escaped and kind == "double" else bad
        reason = reason.when(present & bad, F.lit(why))
        values.append(F.when(present, parsed).cast(kind).alias(name))
    return named.select(*values, "line", reason.alias("reason"))


def split_rejects(lines: DataFrame, line_col: str = "line", max_text: int = MAX_TEXT_LENGTH) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)``: fact rows that fit the table, and ``(line, reason)`` for the rest.

    Every non-empty line lands in exactly one of the two. Callers that write
    both should persist :func:`parse_fact_lines` once and filter it twice.
    """
    parsed = parse_fact_lines(lines, line_col, max_text)
    return loaded_facts(parsed), rejected_lines(parsed)


def loaded_facts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*[name for name, _ in FACT_FIELDS])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")
