"""Calendar helpers: epoch-millisecond instants to local days, month ids and month bounds.

Days are computed without reading the session time zone, so results do not
change with ``spark.sql.session.timeZone``. UTC uses plain integer arithmetic;
other zones shift the instant with ``from_utc_timestamp`` (which honours the
zone's rules, daylight saving included) before taking the day.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_day(millis: str | Column, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of an instant given in epoch milliseconds."""
    ms = _col(millis).cast("long")
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        days = _floor_div(ms, MILLIS_PER_DAY)
    else:
        local = F.from_utc_timestamp(F.timestamp_millis(ms), tz)
        days = _floor_div(F.unix_micros(local), MICROS_PER_DAY)
    return F.date_from_unix_date(days)


def _floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a long: subtracting the non-negative remainder first
    leaves an exact multiple, which a double represents without rounding."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("int")


def visit_days(instants: str | Column, tz: str = "UTC") -> Column:
    """Distinct local days of an array of epoch-millisecond instants.

    NULL elements are ignored; a NULL or empty array gives an empty or NULL
    array, so an ``explode`` over it produces no rows. Deduplicating inside the
    row before exploding keeps the generated row count down to distinct days.
    """
    arr = _col(instants)
    return F.array_distinct(F.transform(F.filter(arr, lambda x: x.isNotNull()), lambda x: instant_day(x, tz)))


def month_id(date: str | Column) -> Column:
    """Integer ``yyyyMM`` of a date."""
    d = _col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def with_calendar_keys(df: DataFrame, millis: str, tz: str = "UTC") -> DataFrame:
    """Add ``date_id`` (local day of the epoch-millisecond column) and its ``month_id``."""
    return df.withColumn("date_id", instant_day(millis, tz)).withColumn("month_id", month_id("date_id"))


def month_bounds(month: int) -> tuple[dt.date, dt.date]:
    """First and last day of a ``yyyyMM`` month, both inclusive."""
    year, mon = divmod(int(month), 100)
    if not 1 <= mon <= 12:
        raise ValueError(f"not a yyyyMM month: {month}")
    return dt.date(year, mon, 1), dt.date(year, mon, calendar.monthrange(year, mon)[1])


def in_month(date: str | Column, month: int) -> Column:
    """Predicate: the date lies in the ``yyyyMM`` month (a NULL date is out).

    The bounds are literals, so the comparison is pushed into Parquet and JDBC
    scans as a range filter.
    """
    first, last = month_bounds(month)
    return _col(date).between(F.lit(first), F.lit(last))


def filter_month(df: DataFrame, month: int, date_col: str = "date_id") -> DataFrame:
    """Keep rows whose ``date_col`` lies in the ``yyyyMM`` month."""
    return df.where(in_month(date_col, month))
